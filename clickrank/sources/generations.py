"""A versioned dataset that is updated atomically through numbered snapshots, called generations.

Tables are written to a new directory under ``<root>/tables/`` and are immutable. A *pointer*, a
small manifest in ``<root>/_pointers/``, lists the tables of every readable generation and records
which one is current. Each commit creates the next pointer, which only one writer can do. As a
result, readers see a complete generation even if a writer fails, a rollback moves no data, and
publishing one split reuses the tables of the other splits.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from clickrank.sources import folders

_POINTERS, _TABLES = "_pointers", "tables"


class UnknownGenerationError(LookupError):
    """Raised when a generation was never published or has expired."""


@dataclass(frozen=True)
class GenerationPointer:
    """Store state after ``changes`` commits. ``tables`` maps generation to part to directory."""

    changes: int = 0
    current: int | None = None
    last: int = 0
    tables: dict[int, dict[str, str]] = field(default_factory=dict)

    def in_use(self) -> set[str]:
        """Return the directories referenced by any readable generation."""
        return {folder for parts in self.tables.values() for folder in parts.values()}


class StagedGeneration:
    """Stages the tables of an uncommitted generation in a unique directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._name = uuid.uuid4().hex
        self.written: dict[str, str] = {}
        self._made: set[str] = set()

    def write(self, split: str, table_name: str, rows: DataFrame) -> DataFrame:
        """Write one split of a table and return the stored data."""
        part = f"{folders.validate_folder_name(split)}/{folders.validate_folder_name(table_name)}"
        self._made.add(folder := f"{_TABLES}/{self._name}/{part}.parquet")
        stored_df = folders.write_table(
            rows.drop("split"), folders.join(self.root, folder)
        )
        self.written[part] = folder
        return stored_df

    def release(self, referenced: set[str]) -> set[str]:
        """Delete the unreferenced directories created by this instance and return their paths."""
        unreferenced = self._made - referenced
        for folder in unreferenced:
            fs, hadoop_path = folders.resolve_hadoop_path(
                self.spark, folders.join(self.root, folder)
            )
            fs.delete(hadoop_path, True)
        self._made -= unreferenced
        return unreferenced


# Staged generations committed or aborted by this process. Only their directories are ever deleted.
_closed_drafts: list[StagedGeneration] = []


class GenerationStore:
    """Publishes, rolls back and expires the generations in ``root``. Supports concurrent writers.

    :class:`~clickrank.sources.dataset.Dataset` reads the store like any other dataset directory.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, folders.join(root)

    def pointer(self) -> GenerationPointer:
        """Return the latest pointer, found by binary search since versions are contiguous."""
        version, stride = 0, 1
        while self._has_pointer(version + stride):
            version, stride = version + stride, 2 * stride
        while stride := stride // 2:
            version += stride * self._has_pointer(version + stride)
        if not version:
            return GenerationPointer()
        record = folders.read_json_record(self.spark, self._pointer_path(version))
        tables = {int(number): parts for number, parts in record["tables"].items()}
        return GenerationPointer(**record | {"tables": tables})

    def paths(self, generation: int | None = None) -> dict[str, str]:
        """Map each ``<split>/<table>`` to its path in a generation, by default the current one."""
        pointer = self.pointer()
        if generation is None and pointer.current is None:
            return {}
        parts = pointer.tables[
            self._readable(pointer, generation, default=pointer.current)
        ]
        return {part: folders.join(self.root, folder) for part, folder in parts.items()}

    @contextmanager
    def publication(self) -> Iterator[StagedGeneration]:
        """Yield a staged generation and commit it as current if the block exits without an error.

        Tables that were not written are inherited from the generation current at commit time.
        """
        staged = StagedGeneration(self.spark, self.root)

        def publish(pointer: GenerationPointer) -> GenerationPointer:
            next_generation = pointer.last + 1
            parts = pointer.tables.get(pointer.current, {}) | staged.written
            tables = pointer.tables | {next_generation: parts}
            return replace(
                pointer, current=next_generation, last=next_generation, tables=tables
            )

        try:
            yield staged
            self._change(publish)
        finally:
            _closed_drafts.append(staged)

    def roll_back(self, generation: int | None = None) -> int:
        """Roll back to a readable generation, by default the previous one. Later ones are kept."""

        def set_current(pointer: GenerationPointer) -> GenerationPointer:
            previous = max(
                (gen for gen in pointer.tables if gen < pointer.current), default=None
            )
            return replace(
                pointer, current=self._readable(pointer, generation, default=previous)
            )

        return self._change(set_current).current

    def expire(self, keep: int = 0) -> dict[str, bool]:
        """Expire all generations except the current one and the ``keep`` most recent others.

        Returns a mapping from each unreferenced directory to whether it was deleted. Directories
        written by this process are deleted, for both expired and aborted generations. Those written
        by other processes are never deleted, since they may belong to a publication in progress.
        """
        if keep < 0:
            raise ValueError(f"keep must not be negative, got {keep}")

        def drop_expired(pointer: GenerationPointer) -> GenerationPointer:
            noncurrent = sorted(pointer.tables.keys() - {pointer.current}, reverse=True)
            retained = {
                gen: parts
                for gen, parts in pointer.tables.items()
                if gen not in noncurrent[keep:]
            }
            return replace(pointer, tables=retained)

        # A staged generation closed by now was either committed before the pointer is read below,
        # or never will be.
        closed = [staged for staged in _closed_drafts if staged.root == self.root]
        referenced = self._change(drop_expired).in_use()
        deleted = {folder for staged in closed for folder in staged.release(referenced)}
        unreferenced = sorted(deleted | set(self._stored_folders()) - referenced)
        return {
            folders.join(self.root, folder): folder in deleted
            for folder in unreferenced
        }

    def _change(
        self, update: Callable[[GenerationPointer], GenerationPointer]
    ) -> GenerationPointer:
        """Commit the next pointer with optimistic concurrency, retrying the update on conflict."""
        while True:
            base = self.pointer()
            if (updated := update(base)) == base:
                return base
            updated = replace(updated, changes=base.changes + 1)
            if folders.create_record(
                self.spark, self._pointer_path(updated.changes), asdict(updated)
            ):
                return updated

    def _readable(
        self, pointer: GenerationPointer, generation: int | None, default: int | None
    ) -> int:
        generation = default if generation is None else generation
        if generation not in pointer.tables:
            raise UnknownGenerationError(
                f"{self.root} has the generations {sorted(pointer.tables)}, not {generation}"
            )
        return generation

    def _stored_folders(self, parent: str = _TABLES) -> Iterator[str]:
        for name in folders.children(self.spark, folders.join(self.root, parent)):
            folder = folders.join(parent, name)
            yield from (
                [folder] if folder.count("/") == 3 else self._stored_folders(folder)
            )

    def _has_pointer(self, changes: int) -> bool:
        return folders.exists(self.spark, self._pointer_path(changes))

    def _pointer_path(self, changes: int) -> str:
        return folders.join(self.root, _POINTERS, f"{changes:08d}.json")

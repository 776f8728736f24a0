"""A dataset directory with one Parquet file or directory per table, named ``<table>.parquet``.

The catalogue and the click log use one of three layouts: a single table with a ``split`` column,
``<root>/<split>/<table>.parquet`` as written by the conversion jobs, or published generations.
"""

from collections.abc import Callable, Iterable
from functools import cached_property, partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickrank.plans.frames import run_concurrently, union
from clickrank.plans.lineage import resolve_output_dir
from clickrank.sources import folders
from clickrank.sources.generations import GenerationStore
from clickrank.sources.schemas import FILE_FIELDS, SPLITS, TABLE_SCHEMAS

# Exclusive upper bound on line numbers in a converted split. Splits are numbered independently.
LINES_PER_SPLIT = 2**60
# Column holding the original line number, as stored in the split's files.
STORED_NO = "stored_no"

# Maps (split, table name) to a DataFrame.
RowReader = Callable[[str, str], DataFrame]
DatasetParts = dict[tuple[str, str], DataFrame]


class Dataset:
    """Reads and writes the tables of one dataset directory.

    In a generation store, reads are pinned to the given generation, or to the one that is current
    on first access, so all returned tables come from a consistent snapshot.
    """

    def __init__(
        self, spark: SparkSession, root: str, generation: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self._generation = generation

    @classmethod
    def for_output(
        cls, spark: SparkSession, root: str | None, purpose: str
    ) -> "Dataset":
        """Return a job's output dataset at ``root``, by default a new shared subdirectory."""
        return cls(spark, resolve_output_dir(spark, root, purpose))

    def path(self, name: str, split: str | None = None) -> str:
        """Return the storage path of a table or one of its splits."""
        default_path = folders.join(
            self.root, *([split] if split else []), f"{name}.parquet"
        )
        return (
            self._published.get(f"{split}/{name}", default_path)
            if split
            else default_path
        )

    def path_to_change(self, name: str, split: str) -> str:
        """Return a split's :meth:`path` for in-place writes; raise if the split is published."""
        if f"{split}/{name}" in self._published:
            raise PermissionError(
                f"the {name} of {self.root} change only by a new generation"
            )
        return self.path(name, split)

    def has(self, name: str, split: str | None = None) -> bool:
        """Return whether a table, or the given split of it, exists."""
        return folders.exists(self.spark, self.path(name, split))

    def table(self, name: str, *, optional: bool = False) -> DataFrame:
        """Read a table by name. A missing ``optional`` table returns an empty DataFrame."""
        if optional and not self.has(name):
            return folders.read_table(self.spark, TABLE_SCHEMAS[name])
        return self._scan(name, self.path(name))

    def news(self, *splits: str) -> DataFrame:
        """Read the catalogue for the given splits, or for all splits by default."""
        return self.lines("news", *splits)

    def behaviors(self, *splits: str) -> DataFrame:
        """Read the click log for the given splits, or for all splits by default."""
        return self.lines("behaviors", *splits)

    def lines(self, name: str, *splits: str) -> DataFrame:
        """Read ``news`` or ``behaviors`` from any layout, with a globally unique ``line_no``."""
        _validate_splits(splits)
        if self.has(name):
            df = self.table(name)
            return df.filter(col("split").isin(*splits)) if splits else df
        selected_splits = splits or [split for split in SPLITS if self.has(name, split)]
        if not selected_splits:
            raise FileNotFoundError(f"{self.root} holds no {name} table")
        return union(
            self.stored_split(name, split).drop(STORED_NO) for split in selected_splits
        )

    def stored_split(self, name: str, split: str) -> DataFrame:
        """Read a separately stored split, adding :data:`STORED_NO` for predicate pushdown."""
        stored_no = col("line_no")
        offset = SPLITS.index(split) * LINES_PER_SPLIT
        return self._scan(name, self.path(name, split)).withColumns(
            {
                "line_no": stored_no % LINES_PER_SPLIT + offset,
                "split": lit(split),
                STORED_NO: stored_no,
            }
        )

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a table and return the stored data."""
        return folders.write_table(df, self.path(name), partition_by)

    def write_split(self, name: str, split: str, df: DataFrame) -> DataFrame:
        """Overwrite only the given split of a table and return the stored data."""
        stored_df = folders.write_table(
            df.drop("split"), self.path_to_change(name, split)
        )
        return stored_df.withColumn("split", lit(split))

    def replace_splits(
        self, splits: Iterable[str], read_rows: RowReader
    ) -> DatasetParts:
        """Overwrite the catalogue and the log of each split with ``read_rows(split, table)``.

        In a generation store this publishes a new generation, so an interrupted run has no effect.
        """
        if self._published:
            return self.publish_splits(splits, read_rows)
        return self._each_part(
            splits, lambda s, name: self.write_split(name, s, read_rows(s, name))
        )

    def publish_splits(
        self, splits: Iterable[str], read_rows: RowReader
    ) -> DatasetParts:
        """Like :meth:`replace_splits`, but always publish a new generation and switch to it."""
        store = GenerationStore(self.spark, self.root)
        with store.publication() as staged:
            stored_parts = self._each_part(
                splits, lambda *part: staged.write(*part, read_rows(*part))
            )
        self._published = store.paths()
        return {
            part: df.withColumn("split", lit(part[0]))
            for part, df in stored_parts.items()
        }

    def mark_own_numbering(self, split: str) -> None:
        """Mark a split's log as restarting line numbers rather than continuing earlier ones."""
        folders.write_record(
            self.spark, self._numbering_mark(split), {"restarts": True}
        )

    def has_own_numbering(self, split: str) -> bool:
        """Check for the :meth:`mark_own_numbering` marker. Overwriting the log removes it."""
        return folders.exists(self.spark, self._numbering_mark(split))

    def record(self, name: str) -> dict | None:
        """Read a small JSON record from the dataset root; return None if missing or incomplete."""
        return folders.read_json_record(self.spark, folders.join(self.root, name))

    def write_record(self, name: str, record: dict) -> None:
        """Create or overwrite a JSON record in the dataset root."""
        folders.write_record(self.spark, folders.join(self.root, name), record)

    @cached_property
    def _published(self) -> dict[str, str]:
        return GenerationStore(self.spark, self.root).paths(self._generation)

    def _each_part(self, splits: Iterable[str], write: RowReader) -> DatasetParts:
        parts = list(product(dict.fromkeys(splits), FILE_FIELDS))
        _validate_splits(split for split, _ in parts)
        return dict(
            zip(
                parts,
                run_concurrently(
                    self.spark, *(partial(write, *part) for part in parts)
                ),
            )
        )

    def _numbering_mark(self, split: str) -> str:
        return folders.join(self.path("behaviors", split), "_numbering.json")

    def _scan(self, name: str, path: str) -> DataFrame:
        if name == "behaviors":
            # The two list columns may be strings or arrays, so infer the schema from the files.
            df = self.spark.read.parquet(path)
            known_columns = ("line_no", "split", *FILE_FIELDS[name])
            return df.select(
                *(column for column in df.columns if column in known_columns)
            )
        return folders.read_table(self.spark, TABLE_SCHEMAS[name], path)


def _validate_splits(splits: Iterable[str]) -> None:
    if unknown := set(splits) - set(SPLITS):
        raise ValueError(f"unknown splits {sorted(unknown)}; expected some of {SPLITS}")

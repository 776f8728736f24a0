"""Parquet tables written as numbered increments, with one directory per increment.

An increment is committed only once its marker is written, so an interrupted write leaves the table
unchanged. Writes are idempotent: a repeated number, as from a replayed micro-batch, is stored once.

When a tier reaches ``compact_after`` increments, the next write compacts them into one increment of
the tier above. Read and write amplification are therefore logarithmic. Older directories are
retained, so the table can be read as of any increment. A caller that supplies the increment number,
such as a streaming query, avoids directory listings.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from clickrank.sources import folders

COMPACTION_THRESHOLD = 16
_MARKER_FILE = "_increment.json"


class Increment(NamedTuple):
    """A directory covering increments ``since`` through ``number``, with metadata in ``facts``."""

    number: int
    since: int
    tier: int
    facts: dict | None = None


class AppendTable:
    """An append-only table that reads as the union of all its increments."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.compact_after = compact_after

    def add(self, df: DataFrame, number: int | None = None) -> int:
        """Write an increment (by default the next) unless already committed; return its number."""
        number = self.next_number() if number is None else number
        if self.holds(number):
            return number
        active, to_compact, tier = self._live(number - 1), [], 0
        while (
            len(same_tier := [inc for inc in active if inc.tier == tier])
            >= self.compact_after
        ):
            to_compact, tier = to_compact + same_tier, tier + 1
        if to_compact:
            df = self._compacted(self._read(to_compact).unionByName(df))
        since = to_compact[-1].since if to_compact else number
        marker = {"since": since, "tier": tier, "facts": self._write(df, number)}
        folders.write_record(
            self.spark, folders.join(self._folder(number), _MARKER_FILE), marker
        )
        return number

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read a snapshot at increment ``as_of`` (default: latest), unaffected by later writes."""
        active = self._live(as_of)
        return (
            self._compacted(self._read(active))
            if len(active) > 1
            else self._read(active)
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed increments."""
        return self.next_number() == 0

    def holds(self, number: int) -> bool:
        """Return whether the given increment is committed."""
        return self._marker(number) is not None

    def next_number(self) -> int:
        """Return the number after the last committed increment, or 0 if there is none."""
        latest = self._latest(None)
        return latest.number + 1 if latest else 0

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, number: int) -> dict:
        """Write an increment's data and return the metadata to store in its commit marker."""
        folders.write_table(df, self._folder(number))
        return {}

    def _read(self, increments: list[Increment]) -> DataFrame:
        paths = (self._folder(inc.number) for inc in increments)
        return folders.read_table(self.spark, self.schema, *paths)

    def _live(self, as_of: int | None) -> list[Increment]:
        """Return the committed increments not superseded by compaction, newest first."""
        active: list[Increment] = []
        while increment := self._latest(active[-1].since - 1 if active else as_of):
            active.append(increment)
        return active

    def _latest(self, as_of: int | None) -> Increment | None:
        for number in self._candidates(as_of):
            if marker := self._marker(number):
                return Increment(number, **marker)
        return None

    def _candidates(self, as_of: int | None) -> Iterator[int]:
        """Yield candidate numbers, newest first, trying ``as_of`` before listing the directory."""
        if as_of is not None:
            if as_of < 0:
                return
            yield as_of
        numbers = (
            int(name)
            for name in folders.children(self.spark, self.path)
            if name.isdigit()
        )
        yield from sorted(
            (n for n in numbers if as_of is None or n < as_of), reverse=True
        )

    def _folder(self, number: int) -> str:
        return folders.join(self.path, f"{number:08d}")

    def _marker(self, number: int) -> dict | None:
        return folders.read_json_record(
            self.spark, folders.join(self._folder(number), _MARKER_FILE)
        )


class UpsertTable(AppendTable):
    """A table deduplicated by key, keeping each key's row with the latest ``increment``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        super().__init__(spark, path, f"{schema}, increment bigint", compact_after)
        self.keys = list(keys)

    def add(self, df: DataFrame, number: int | None = None) -> int:
        """Upsert the rows of ``df``, which must contain at most one row per key."""
        number = self.next_number() if number is None else number
        return super().add(df.withColumn("increment", lit(number).cast("long")), number)

    def _compacted(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, "increment").alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*").select(*df.columns)

"""Base class for streaming jobs with a file source, a checkpoint and a persisted result."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from clickrank.sources import folders
from clickrank.sources.increments import AppendTable, UpsertTable
from clickrank.sources.schemas import TABLE_SCHEMAS


class StreamJob(ABC):
    """A job that stores its result and checkpoint in ``output_dir`` and resumes on restart.

    No job sets a watermark, because late rows must never be dropped.
    """

    # The table whose declared schema is used to read incoming Parquet files.
    source_table: ClassVar[str]

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = str(output_dir)

    def start(
        self,
        source_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process new files and stop, or keep running on a trigger ``interval`` ("30 seconds")."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self.start_on(self._read(reader, str(source_dir)), interval)

    def start_on(
        self, stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Like :meth:`start`, for a stream from any replayable source, such as a message queue."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._write(stream).option(
            "checkpointLocation", self._path("checkpoint")
        )
        return writer.trigger(**trigger).start()

    def run(
        self,
        source_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return :meth:`result`."""
        self.start(source_dir, files_per_batch, interval).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _write(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _read(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        return reader.schema(TABLE_SCHEMAS[self.source_table]).parquet(source_dir)

    def _path(self, name: str) -> str:
        return folders.join(self.output_dir, name)

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, self._path(name), schema)

    def _upsert_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, self._path(name), schema, keys)


def make_batch_sink(
    table: AppendTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` sink that writes each transformed micro-batch exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # A replayed batch must still be fully consumed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(transform(batch_df), batch_id)

    return write_batch

"""Streaming jobs that score requests. Invalid requests get a validation status and a null score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from clickrank.models.attention import AttentionModel
from clickrank.models.exported import ExportedModel
from clickrank.operators.requests import with_validation_status
from clickrank.plans.frames import run_concurrently
from clickrank.plans.lineage import ScratchSpace
from clickrank.sources import folders
from clickrank.sources.seen_keys import SeenKeys
from clickrank.streaming.job import StreamJob


class ServeRequests(StreamJob):
    """Stateless job that scores every incoming row with an exported model."""

    source_table = "score_requests"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: ExportedModel,
        vocab_size: int,
    ) -> None:
        super().__init__(spark, output_dir)
        self.model, self.vocab_size = model, vocab_size

    def result(self) -> DataFrame:
        schema = "request_id bigint, status string, score float"
        return folders.read_table(self.spark, schema, self._path("answers"))

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self.model.score(
            with_validation_status(stream, self.vocab_size), "request_id", "status"
        )
        return scored_df.writeStream.format("parquet").option(
            "path", self._path("answers")
        )


class ScoreRequestsOnce(StreamJob):
    """Scores each ``request_id`` exactly once with stored weights, however late duplicates arrive.

    The streaming query is stateless. Processed IDs are tracked in a :class:`SeenKeys` table next to
    the output. Each micro-batch reads that table as of the previous batch, so replays are idempotent.
    """

    source_table = "score_requests"

    def __init__(
        self, spark: SparkSession, output_dir: str, model: AttentionModel
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = model
        self._answers = self._append_table(
            "answers",
            "request_id bigint, sent_at timestamp_ntz, status string, score double",
        )
        self._seen = SeenKeys(spark, self._path("seen_ids"))

    def result(self) -> DataFrame:
        return self._answers.read()

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._answer)

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._answers.holds(batch_id) and self._seen.holds(batch_id):
            return
        scratch = ScratchSpace(self.spark)
        batch_keys = scratch.write(
            "ids", batch_df.select(col("request_id").alias("key")).distinct()
        )
        seen_keys = self._seen.among(batch_keys, scratch, upto=batch_id - 1)
        deduplicated_df = batch_df.dropDuplicates(["request_id"])
        new_requests_df = deduplicated_df.join(
            seen_keys.toDF("request_id"), "request_id", "left_anti"
        )
        scored_df = self.model.score_requests(new_requests_df, "request_id", "sent_at")
        run_concurrently(
            self.spark,
            lambda: self._answers.add(scored_df, batch_id),
            lambda: self._seen.add(
                batch_keys.join(seen_keys, "key", "left_anti"), batch_id
            ),
        )
        scratch.release()

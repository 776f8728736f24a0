"""Streaming jobs that monitor a deployed model's quality and the progress of training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    some,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from clickrank.functions.scores import logistic_loss, nan_to_null, sigmoid
from clickrank.functions.text import log_time
from clickrank.operators.impressions import ImpressionFilter
from clickrank.operators.scoring import Scorer, score_impressions
from clickrank.plans.frames import run_concurrently, union
from clickrank.plans.lineage import ScratchSpace
from clickrank.sources.schemas import TABLE_SCHEMAS
from clickrank.sources.seen_keys import SeenKeys
from clickrank.streaming.job import StreamJob


class MonitorHourlyQuality(StreamJob):
    """Scores incoming log lines and upserts hourly click counts, mean probability and log loss.

    Metrics are stored as running sums, so late rows are simply added to their event-time hour.
    """

    source_table = "behaviors"

    def __init__(self, spark: SparkSession, output_dir: str, scorer: Scorer) -> None:
        super().__init__(spark, output_dir)
        self.scorer = scorer
        self._untimed = self._append_table(
            "untimed_lines", TABLE_SCHEMAS[self.source_table]
        )
        self._hours = self._upsert_table(
            "hours",
            "hour_start timestamp_ntz, shown bigint, positives bigint, scored bigint, "
            "prob_sum double, loss_sum double",
            ["hour_start"],
        )

    def result(self) -> DataFrame:
        return self._hours.read().select(
            "hour_start",
            "shown",
            "positives",
            "scored",
            try_divide("prob_sum", "scored").alias("mean_prob"),
            try_divide("loss_sum", "scored").alias("log_loss"),
        )

    def set_aside(self) -> DataFrame:
        """Return the lines quarantined because their timestamp is missing or unparseable."""
        return self._untimed.read()

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        event_time = col("at")
        hour_start = event_time.cast("date").cast("timestamp_ntz") + make_dt_interval(
            hours=hour(event_time)
        )
        lines = stream.withColumn("at", log_time(col("shown_at")))
        return lines.withColumn("hour_start", hour_start).writeStream.foreachBatch(
            self._store
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        has_invalid_time = isnull("hour_start")
        run_concurrently(
            self.spark,
            lambda: self._untimed.add(
                lines.filter(has_invalid_time).drop("at", "hour_start"), batch_id
            ),
            lambda: self._hours.add(
                self._changed_hours(lines.filter(~has_invalid_time)), batch_id
            ),
        )

    def _changed_hours(self, lines: DataFrame) -> DataFrame:
        score, label = col("score"), col("label")
        measures = {
            "shown": lit(1),
            "positives": label,
            "scored": score.isNotNull().cast("int"),
            "prob_sum": sigmoid(score),
            "loss_sum": logistic_loss(score, label),
        }
        scored = score_impressions(
            lines, {"score": self.scorer}, "hour_start", shown=ImpressionFilter.BINARY
        )
        updates = scored.withColumns(measures).select("hour_start", *measures)
        has_changed = some(isnull("increment")).alias("changed")
        return (
            union([updates, self._hours.read()])
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in measures), has_changed)
            .filter("changed")
            .drop("changed")
        )


class MonitorRunProgress(StreamJob):
    """Upserts a progress row per training run from a metric stream that may contain duplicates.

    The query is stateless: seen entries and epochs are stored in tables next to the progress table.
    Each micro-batch reads all three as of the previous batch, so a replay gives the same counts.
    """

    source_table = "run_metrics"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._seen = SeenKeys(spark, self._path("seen_entries"))
        self._epochs = self._append_table("epochs", "run_id string, step bigint")
        self._runs = self._upsert_table(
            "runs",
            "run_id string, entries bigint, epochs bigint, last_batch_loss double, "
            "best_val_auc double, last_logged_at timestamp_ntz, last_batch_no bigint",
            ["run_id"],
        )

    def result(self) -> DataFrame:
        return self._runs.read().drop("last_batch_no", "increment")

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def _store(self, entries: DataFrame, batch_id: int) -> None:
        if all(
            table.holds(batch_id) for table in (self._seen, self._epochs, self._runs)
        ):
            return
        scratch = ScratchSpace(self.spark)
        prev_batch_id = batch_id - 1
        key = col("log_no").alias("key")
        deduplicated = scratch.write("entries", entries.dropDuplicates(["log_no"]))
        seen_keys = self._seen.among(
            deduplicated.select(key), scratch, upto=prev_batch_id
        )
        new_entries = deduplicated.join(seen_keys.toDF("log_no"), "log_no", "left_anti")
        train_losses = deduplicated.filter("metric = 'train_loss' AND step IS NOT NULL")
        new_epochs = (
            train_losses.select("run_id", "step")
            .distinct()
            .subtract(self._epochs.read(prev_batch_id))
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.add(new_entries.select(key), batch_id),
            lambda: self._epochs.add(new_epochs, batch_id),
            lambda: self._runs.add(
                self._changed_runs(new_entries, new_epochs, prev_batch_id), batch_id
            ),
        )
        scratch.release()

    def _changed_runs(
        self, new_entries: DataFrame, new_epochs: DataFrame, prev_batch_id: int
    ) -> DataFrame:
        """Return updated progress rows for runs with new entries (a new epoch implies one)."""
        metric = col("metric")
        value = nan_to_null(col("metric_value"))
        is_batch_loss = (metric == "batch_loss") & value.isNotNull()
        entry_updates = new_entries.select(
            "run_id",
            lit(1).alias("entries"),
            lit(0).alias("epochs"),
            value.alias("last_batch_loss"),
            when(metric == "val_auc", value).alias("best_val_auc"),
            col("logged_at").alias("last_logged_at"),
            when(is_batch_loss, col("log_no")).alias("last_batch_no"),
        )
        epoch_updates = new_epochs.select("run_id", lit(1).alias("epochs"))
        runs = (
            union([entry_updates, epoch_updates, self._runs.read(prev_batch_id)])
            .groupBy("run_id")
            .agg(
                F.sum("entries").alias("entries"),
                F.sum("epochs").alias("epochs"),
                max_by("last_batch_loss", "last_batch_no").alias("last_batch_loss"),
                F.max("best_val_auc").alias("best_val_auc"),
                F.max("last_logged_at").alias("last_logged_at"),
                F.max("last_batch_no").alias("last_batch_no"),
                some(isnull("increment")).alias("changed"),
            )
        )
        return runs.filter("changed").drop("changed")

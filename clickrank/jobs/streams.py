"""Entry points for the streaming jobs that monitor a source directory.

Each job reads new files from ``source_dir``, at most ``files_per_batch`` per micro-batch, writes
its output and checkpoint to ``output_dir``, and returns the cumulative result. If ``every`` sets a
trigger interval, such as "30 seconds", the job keeps running instead of stopping once all available
files are processed.
"""

from pyspark.sql import DataFrame, SparkSession

from clickrank.models import registry
from clickrank.models.attention import AttentionModel
from clickrank.models.exported import ExportedModel
from clickrank.models.two_tower import TwoTowerModel
from clickrank.sources.dataset import Dataset
from clickrank.streaming.histories import USER_BUCKETS, UpsertClickHistories
from clickrank.streaming.ingestion import (
    AppendSamples,
    IngestBehaviors,
    UpsertCatalogue,
)
from clickrank.streaming.monitoring import MonitorHourlyQuality, MonitorRunProgress
from clickrank.streaming.requests import ScoreRequestsOnce, ServeRequests


def serve_request_stream(
    spark: SparkSession,
    model_file: str,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    *,
    vocab_size: int,
) -> DataFrame:
    """Score every incoming request with an ONNX model that has ``vocab_size`` word embeddings."""
    job = ServeRequests(
        spark, output_dir, ExportedModel.from_file(spark, model_file), vocab_size
    )
    return job.run(source_dir, files_per_batch, every)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming requests and score each once with a saved attention model."""
    model = registry.load(
        Dataset(spark, data_dir), AttentionModel.kind, version, registry_dir
    )
    return ScoreRequestsOnce(spark, output_dir, model).run(
        source_dir, files_per_batch, every
    )


def stream_ingest_behaviors(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest raw log files into the behavior log as they land in each split's directory.

    Any batch job can then read the log by using ``output_dir`` as its data directory.
    """
    return IngestBehaviors(spark, output_dir).run(source_dir, files_per_batch, every)


def stream_history_samples(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    split: str = "train",
) -> DataFrame:
    """Append training samples built from incoming log rows and the catalogue in ``data_dir``."""
    job = AppendSamples(spark, output_dir, Dataset(spark, data_dir).news(split), split)
    return job.run(source_dir, files_per_batch, every)


def stream_catalogue_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert article rows, which may arrive out of order, into a tokenized catalogue."""
    return UpsertCatalogue(spark, output_dir).run(source_dir, files_per_batch, every)


def stream_hourly_quality(
    spark: SparkSession,
    data_dir: str,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the log stream with the two-tower model; track hourly clicks, probability and loss."""
    model = registry.load(
        Dataset(spark, data_dir), TwoTowerModel.kind, version, registry_dir
    )
    return MonitorHourlyQuality(spark, output_dir, model.scorer()).run(
        source_dir, files_per_batch, every
    )


def stream_run_progress(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a progress summary of all training runs from their incoming metrics."""
    return MonitorRunProgress(spark, output_dir).run(source_dir, files_per_batch, every)


def stream_click_histories(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Upsert each user's latest clicks for use as the history in their next scoring request."""
    job = UpsertClickHistories(spark, output_dir, buckets=buckets)
    return job.run(source_dir, files_per_batch, every)

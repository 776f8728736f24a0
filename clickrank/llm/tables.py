"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.plans.frames import spread
from clickrank.sources import folders

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` and apply :func:`prepare_text_table`."""
    return prepare_text_table(
        spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))
    )


def prepare_text_table(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame and its Spark session for processing long texts.

    Repartitions a small table whose few files would leave most cores idle. Also limits the Arrow
    batch size unless the session already sets it, since each batch is buffered several times during
    transfer to Python.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    has_few_files = 2 * len(df.inputFiles()) <= spark.sparkContext.defaultParallelism
    return spread(df) if has_few_files else df

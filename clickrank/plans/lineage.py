"""Store intermediate results in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="clickrank-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return folders.join(
        get_checkpoint_dir(spark), "clickrank", f"{prefix}-{uuid.uuid4().hex}"
    )


def get_application_dir(spark: SparkSession, prefix: str, key: str) -> str:
    """Return a path under the checkpoint directory that is stable per ``key`` and application."""
    sc = spark.sparkContext
    dir_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{sc.applicationId} {sc.startTime} {key}")
    return folders.join(
        get_checkpoint_dir(spark), "clickrank", f"{prefix}-{dir_id.hex}"
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, falling back to :func:`new_temp_dir`."""
    return str(output_dir) if output_dir else new_temp_dir(spark, prefix)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a table as a reliable checkpoint so that all later reads are consistent."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint_table`, but as Parquet: smaller, columnar, and with size statistics."""
    return folders.write_table(df, new_temp_dir(df.sparkSession, prefix))


class ScratchSpace:
    """Temporary tables of an iterative job, stored in a dedicated directory.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: str) -> None:
        self._spark, self._options = spark, options
        self._root = new_temp_dir(spark, "scratch")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table under ``name`` and return it with its lineage truncated."""
        path = folders.join(self._root, name)
        return folders.write_table(df, path, partition_by, **self._options)

    def read(self, schema: str, *names: str) -> DataFrame:
        """Read previously written tables or table partitions into one DataFrame."""
        paths = (folders.join(self._root, name) for name in names)
        return folders.read_table(self._spark, schema, *paths)

    def parts(self, name: str) -> list[str]:
        """List a table's partitions, such as ``day=1``."""
        return folders.children(self._spark, folders.join(self._root, name))

    def release(self, *path_parts: str) -> None:
        """Delete a table or one of its partitions. With no arguments, delete all tables."""
        fs, path = folders.resolve_hadoop_path(
            self._spark, folders.join(self._root, *path_parts)
        )
        fs.delete(path, True)

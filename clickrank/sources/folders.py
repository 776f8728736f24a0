"""Read and write tables and small JSON records on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Sequence
from os import PathLike
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def join(root: str | PathLike, *parts: str | int) -> str:
    """Join path segments onto a ``root`` path or URI."""
    return "/".join([str(root).rstrip("/"), *map(str, parts)])


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a safe directory name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(f"a name may hold only letters, digits, _ and -, not {name!r}")
    return name


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def file_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file if it does not exist; return whether this call created it.

    Exactly one concurrent caller succeeds on local disks and on any file system with an atomic,
    non-overwriting rename, such as HDFS. Other storage systems require a single writer at a time.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = join(hadoop_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    write_bytes(spark, temp_path, content)
    _, temp_hadoop_path = resolve_hadoop_path(spark, temp_path)
    try:
        if fs.getUri().getScheme() != "file":
            return fs.rename(temp_hadoop_path, hadoop_path)
        # A local rename would overwrite an existing file, whereas creating a hard link fails.
        link, target = (
            fs.pathToFile(p).toPath() for p in (hadoop_path, temp_hadoop_path)
        )
        spark._jvm.java.nio.file.Files.createLink(link, target)
        return True
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    finally:
        fs.delete(temp_hadoop_path, False)


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON record, or return None if it is missing or only partially written."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except json.JSONDecodeError:
        return None


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Create or overwrite a JSON record."""
    write_bytes(spark, path, json.dumps(record, sort_keys=True).encode())


def create_record(spark: SparkSession, path: str, record: dict) -> bool:
    """Create a JSON record with :func:`create_once`; return whether this call created it."""
    if create_once(spark, path, json.dumps(record, sort_keys=True).encode()):
        return True
    if not exists(spark, path):
        raise OSError(f"could not create {path}")
    return False


def append_rows(
    spark: SparkSession, path: str, rows: pa.Table, name: str | None = None
) -> None:
    """Append a few rows to a Parquet table without a Spark job; a no-op if file ``name`` exists."""
    content = pa.BufferOutputStream()
    file_path = join(path, f"{name or uuid.uuid4().hex}.parquet")
    pq.write_table(rows, content)
    if not create_once(
        spark, file_path, content.getvalue().to_pybytes()
    ) and not exists(spark, file_path):
        raise OSError(f"could not create {file_path}")


def read_table(spark: SparkSession, schema: StructType | str, *paths: str) -> DataFrame:
    """Read Parquet directories with an explicit schema to skip schema inference."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.options(partitionOverwriteMode="static", **options).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    stored_df = read_table(df.sparkSession, df.schema, path)
    return stored_df.select(*df.columns) if partition_by else stored_df

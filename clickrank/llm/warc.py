"""Write pages to WARC archives and read them back, with one task per archive."""

import io
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.llm.kernels import chunks
from clickrank.llm.warc_format import (
    Record,
    format_digest,
    build_gzip_member,
    read_records,
)
from clickrank.plans.frames import column
from clickrank.plans.lookup import Lookup
from clickrank.sources import folders

ARCHIVE_SUFFIX = ".warc.gz"
TARGET_ARCHIVE_BYTES = 128 * 2**20
WHOLE_FILE_BYTES = 64 * 2**20

_RECORD_SCHEMA = (
    "archive string, offset long, length long, status string, record_type string, "
    "record_id string, refers_to string, url string, date string, payload_bytes long, "
    "payload_digest string, payload binary"
)
_MANIFEST = "_archives.json"
_ATTEMPTS = "_attempts"
_BATCH_BYTES = 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class IncompleteArchivesError(OSError):
    """Raised when an archive write did not finish or the files no longer match the manifest."""


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row to a new ``folder``, about ``archive_bytes`` of payload per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the largest id become
    response records and the rest become revisit records. A null id sorts lowest, a null payload is
    written as empty and a null URL as ``about:blank``. Duplicate rows produce duplicate records,
    and other columns are ignored. Payloads are never split across records, and an empty DataFrame
    produces a folder with no archives.

    The manifest is written last. Until it exists, :func:`read_archives` rejects the folder and the
    write can be retried. Files from a failed attempt remain but are excluded from the manifest.
    """
    spark = pages.sparkSession
    attempt = uuid.uuid4().hex
    if folders.exists(spark, folder) and not _is_write_incomplete(spark, folder):
        raise AnalysisException(f"{folder} already exists")
    payload = coalesce(column(payload_col).cast("binary"), lit(b""))
    df = pages.select(
        column(id_col), coalesce(column(url_col), lit("about:blank")), payload
    )
    df = df.toDF("id", "url", "payload").withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    by_digest = df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_stats_df = by_digest.agg(
        F.max("id").alias("original"), count("*").alias("copies")
    )
    original_lookup = Lookup(
        digest_stats_df.where("copies > 1").drop("copies"), ["digest"], pinned=True
    )
    refers_to = when(
        ~col("id").eqNullSafe(col("original")), _format_record_id(col("original"))
    )
    record_id = coalesce(_format_record_id(col("id")), _format_record_id(lit("")))
    records_df = original_lookup.join(df).select(record_id, refers_to, "url", "payload")

    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    blocks_df = records_df.toDF("id", "refers_to", "url", "payload").mapInArrow(
        partial(_serialize_batches, date=date), "block binary"
    )
    # The text writer leaves bytes unchanged, supports every Spark file system, and commits each
    # task's files exactly once. Its line separator restores each block's trailing zero byte.
    writer = blocks_df.select(col("block").cast("string")).write
    writer.option("maxRecordsPerFile", max(archive_bytes // _BATCH_BYTES, 1))
    writer.text(
        folders.join(folder, _ATTEMPTS, attempt), compression="none", lineSep="\0"
    )
    manifest = {"attempt": attempt, **_commit_archives(spark, folder, attempt)}
    if not folders.create_record(spark, folders.join(folder, _MANIFEST), manifest):
        raise AnalysisException(f"{folder} already exists")


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    payloads: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``folder`` into one row per record, verifying digests.

    The columns are ``archive`` plus the fields of :class:`~clickrank.llm.warc_format.Record`.
    Corrupt records are reported in ``status`` and never fail the job. If ``payloads`` is false,
    payloads are verified but returned as null. Files up to ``whole_file_bytes`` are loaded by
    Spark's reader. Larger files are streamed and must be on a file system that PyArrow can also
    access. A folder with no archives returns no rows.

    If ``folder`` itself was created by :func:`write_archives`, its file count and total size must
    match the manifest, or :class:`IncompleteArchivesError` is raised.
    """
    if _is_write_incomplete(spark, folder):
        raise IncompleteArchivesError(f"the writing of {folder} has not finished")
    manifest = folders.read_json_record(spark, folders.join(folder, _MANIFEST)) or {}
    attempt = manifest.pop("attempt", "")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(folder, pathGlobFilter=f"{attempt}*{ARCHIVE_SUFFIX}")
    if manifest and (summary := _summarize_files(files_df)) != manifest:
        raise IncompleteArchivesError(
            f"{folder} should have {manifest}, but has {summary}"
        )
    is_small = col("length") <= whole_file_bytes
    small_files_df = files_df.where(is_small).select("path", "length", "content")
    large_files_df = files_df.where(~is_small).select(
        "path", "length", lit(None).cast("binary")
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(_read, payloads=payloads, schema=to_arrow_schema(schema))
    return small_files_df.union(large_files_df).mapInArrow(read_partition, schema)


def parse_page_id(record_id_col: str) -> Column:
    """Extract the integer page id from a :func:`write_archives` record id, or null if no match."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _format_record_id(page_id: Column) -> Column:
    return concat(lit("<urn:page:"), url_encode(page_id.cast("string")), lit(">"))


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of complete gzip members, stripping each block's trailing zero byte."""
    for batch in batches:
        for chunk in chunks(batch["payload"], _BATCH_BYTES):
            rows = zip(*(values[chunk].to_pylist() for values in batch.columns))
            block = b"".join(_build_page_record(*row, date) for row in rows)
            # A gzip member ends with the high byte of its uncompressed size: zero below 16 MiB.
            if block[-1]:
                block += _build_closing_record(date)
            yield pa.record_batch({"block": [block[:-1]]})


def _build_page_record(
    record_id: str, refers_to: str | None, url: str, payload: bytes, date: str
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": format_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if refers_to:
        return build_gzip_member(
            fields | {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": refers_to},
            http_header,
        )
    return build_gzip_member(fields, http_header + payload)


def _build_closing_record(date: str) -> bytes:
    fields = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    return build_gzip_member(fields, b"")


def _is_write_incomplete(spark: SparkSession, folder: str) -> bool:
    started, committed = (
        folders.exists(spark, folders.join(folder, name))
        for name in (_ATTEMPTS, _MANIFEST)
    )
    return started and not committed


def _summarize_files(files_df: DataFrame) -> dict[str, int]:
    file_count, total_bytes = files_df.agg(count("*"), F.sum("length")).first()
    return {"archives": file_count, "bytes": total_bytes or 0}


def _commit_archives(spark: SparkSession, folder: str, attempt: str) -> dict[str, int]:
    """Move an attempt's staged files to their final paths and return their count and total size.

    The moves run on executors, falling back to the driver if PyArrow cannot access the file system.
    """
    fs, staging_path = folders.resolve_hadoop_path(
        spark, folders.join(folder, _ATTEMPTS, attempt)
    )
    staging_path = fs.makeQualified(staging_path)
    staged_df = (
        spark.read.format("binaryFile")
        .load(staging_path.toString())
        .select("path", "length")
    )
    prefix = folders.join(
        staging_path.getParent().getParent().toString(), f"{attempt}-"
    )
    part_name = regexp_extract("path", r"([^/]*)\.txt$", 1)
    moves_df = staged_df.withColumn(
        "target", concat(lit(prefix), part_name, lit(ARCHIVE_SUFFIX))
    )
    if _tasks_reach(staging_path.toString()):
        summary = _summarize_files(moves_df.mapInArrow(_move_files, moves_df.schema))
    else:
        summary = _summarize_files(moves_df)
        for move in moves_df.toLocalIterator():
            if not fs.rename(
                *(
                    folders.resolve_hadoop_path(spark, p)[1]
                    for p in (move.path, move.target)
                )
            ):
                raise OSError(f"could not name the archive {move.target}")
    fs.delete(staging_path, True)
    return summary


def _tasks_reach(folder: str) -> bool:
    try:
        fs, fs_path = _resolve_filesystem(folder)
        return fs.get_file_info(fs_path).type == pyarrow.fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move files to their targets, skipping any already moved so task retries are idempotent."""
    for batch in batches:
        for move in batch.to_pylist():
            (fs, source), (_, target) = _resolve_filesystem(
                move["path"]
            ), _resolve_filesystem(move["target"])
            if fs.get_file_info(target).size != move["length"]:
                fs.move(source, target)
        yield batch


def _read(
    batches: Iterator[pa.RecordBatch], payloads: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch["path"].to_pylist()
        sizes = batch["length"].to_pylist()
        for path, size, content in zip(paths, sizes, batch["content"]):
            source = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else _open_archive(path)
            )
            with io.BufferedReader(source, _BATCH_BYTES) as archive:
                for records in _batch_records(read_records(archive, size)):
                    rows = [
                        (path, *(r if payloads else r._replace(payload=None)))
                        for r in records
                    ]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(schema))
                    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), "/:@"))


def _open_archive(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += record.length + len(record.payload or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch

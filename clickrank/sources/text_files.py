"""Read and write the MIND text files: TSV catalogues and logs, and the entity vector file.

Quotes and backslashes in these files are literal characters and lines may have too few or too
many fields, so they are read as plain text and split on tabs rather than parsed as CSV.

Files may also be written and read with a ``quote`` character. Values containing a tab or the quote
are quoted, with inner quotes and backslashes escaped by a backslash. Each row is still one line, so
files remain splittable and an unmatched quote cannot corrupt other fields.
"""

import math
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    max_by,
    nullif,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    trim,
    when,
    zip_with,
)

from clickrank.functions.arrays import max_abs
from clickrank.functions.text import WHITE_SPACE, pieces
from clickrank.plans.frames import get_shuffle_partitions
from clickrank.plans.lookup import Lookup
from clickrank.plans.numbering import (
    ROW_INDEX_BITS,
    number_rows,
    row_index_in_partition,
)
from clickrank.sources import folders
from clickrank.sources.dataset import LINES_PER_SPLIT
from clickrank.sources.schemas import FILE_FIELDS, LIST_FIELDS

# The download directory for one release size and split, and its entity vector file.
SPLIT_FOLDER_TEMPLATE = "MIND{size}_{split}"
ENTITY_FILE = "entity_embedding.vec"

# A decimal number with optional sign, point and exponent.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_MAX_CORES = 2**16
# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_PARTS = 10**5


def file_name(table: str) -> str:
    """Return the TSV file name for the ``news`` or ``behaviors`` table."""
    return f"{table}.tsv"


def get_download_path(input_dir: str, size: str, split: str, file_name: str) -> str:
    """Return the path of a downloaded file for the given release size and split."""
    return folders.join(
        input_dir, SPLIT_FOLDER_TEMPLATE.format(size=size, split=split), file_name
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory's files in name order, as ``line_no`` and ``raw_line``.

    Line numbers are unique and increase in read order, but are not consecutive. They combine the
    rank of the line's file block with its row index in the partition, so the lines are read once
    and not shuffled.
    """
    file_path = col("_metadata.file_path").alias("file")
    file_size = col("_metadata.file_size")
    block_start = col("_metadata.file_block_start")
    # Rank every byte range in which a block can start. No two blocks start in the same range.
    range_bytes = _min_block_bytes(spark, file_size)
    range_index = explode(sequence(lit(0), floor(file_size / range_bytes))).alias(
        "stretch"
    )
    file_ranges = (
        spark.read.format("binaryFile").load(path).select(file_path, range_index)
    )
    rank_lookup = Lookup(
        number_rows(file_ranges, ["file", "stretch"], "rank"), ["file", "stretch"]
    )

    is_full_block = col("_metadata.file_block_length") >= least(
        range_bytes, file_size - block_start
    )
    lines = spark.read.text(path, lineSep="\n").select(
        file_path,
        when(is_full_block, floor(block_start / range_bytes)).alias("stretch"),
        row_index_in_partition().alias("row_in_task"),
        col("value").alias("raw_line"),
    )
    rank = when(col("rank") < LINES_PER_SPLIT >> ROW_INDEX_BITS, col("rank")).otherwise(
        raise_error(
            f"the blocks of {path} are too many, or their size was changed while reading"
        )
    )
    line_no = shiftleft(rank, ROW_INDEX_BITS) + col("row_in_task")
    ranked_lines = rank_lookup.join(lines, probe=file_ranges.limit(0))
    return ranked_lines.select(line_no.alias("line_no"), "raw_line")


def _min_block_bytes(spark: SparkSession, file_size: Column) -> Column:
    """Return a lower bound on Spark's block size: bytes per core, clamped by two SQL configs."""
    conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = greatest(floor(file_size / _MAX_CORES), lit(1))
    min_bytes = greatest(bytes_per_core, lit(conf.filesOpenCostInBytes()))
    return least(min_bytes, lit(conf.filesMaxPartitionBytes()))


def _is_blank() -> Column:
    return col("raw_line").rlike(r"\A[\t ]*+\r?\z")


def _strip_carriage_return() -> Column:
    line = col("raw_line")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _quote_pattern(quote: str) -> str:
    if len(quote) != 1 or quote == "\\" or quote not in string.punctuation:
        raise ValueError(
            f"a quote is one punctuation mark other than the backslash, not {quote!r}"
        )
    return re.escape(quote)


def _cells(line: Column, quote: str | None) -> Column:
    if quote is None:
        return F.split(line, "\t")
    quote_re = _quote_pattern(quote)
    terminated_line = concat(line, lit("\t"))
    field_re = (
        rf"(?s)(?:{quote_re}((?:[^{quote_re}\\]++|\\.)*+){quote_re}\t|([^\t]*+)\t)"
    )
    quoted, unquoted = (
        regexp_extract_all(terminated_line, lit(field_re), group) for group in (1, 2)
    )
    fields = zip_with(
        quoted,
        unquoted,
        lambda a, b: concat(regexp_replace(a, rf"\\([{quote_re}\\])", "$1"), b),
    )
    return when(line.contains(quote), fields).otherwise(F.split(line, "\t"))


def with_parsed_fields(
    lines: DataFrame, table: str, quote: str | None = None
) -> DataFrame:
    """Parse each ``raw_line`` and add the string columns of ``news`` or ``behaviors``.

    Blank lines are skipped, empty or missing fields become null and extra fields are ignored. If
    ``quote`` is set, fields fully enclosed in it are unquoted and all others are left unchanged.
    """
    split_lines = lines.filter(~_is_blank()).withColumn(
        "cells", _cells(_strip_carriage_return(), quote)
    )
    fields = {
        name: nullif(get("cells", index), lit(""))
        for index, name in enumerate(FILE_FIELDS[table])
    }
    return split_lines.withColumns(fields).drop("cells")


def parse_lines(lines: DataFrame, table: str, quote: str | None = None) -> DataFrame:
    """Replace ``raw_line`` with the :func:`with_parsed_fields` columns; ID lists become arrays."""
    return split_id_lists(with_parsed_fields(lines, table, quote).drop("raw_line"))


def format_lines(df: DataFrame, table: str, quote: str) -> DataFrame:
    """Serialise rows as TSV, returning ``line_no``, ``raw_line`` and the ``fields`` it encodes.

    ``fields`` holds the row's values, with line breaks replaced by spaces and empty values by null.
    Rows that would produce a blank line are dropped.
    """
    quote_re = _quote_pattern(quote)
    dtypes = dict(df.dtypes)

    def to_single_line(name: str) -> Column:
        text = col(name) if dtypes[name] == "string" else array_join(name, " ")
        for line_break in "\r\n":
            text = replace(text, lit(line_break), lit(" "))
        return coalesce(text, lit(""))

    def quote_if_needed(name: str) -> Column:
        escaped = regexp_replace(name, rf"[{quote_re}\\]", r"\\$0")
        needs_quotes = col(name).contains("\t") | col(name).contains(quote)
        quoted = concat(lit(quote), escaped, lit(quote))
        return when(needs_quotes, quoted).otherwise(col(name))

    field_names = FILE_FIELDS[table]
    normalised = df.withColumns({name: to_single_line(name) for name in field_names})
    return normalised.filter(trim(concat(*field_names)) != "").select(
        "line_no",
        concat_ws("\t", *map(quote_if_needed, field_names)).alias("raw_line"),
        array(*(nullif(name, lit("")) for name in field_names)).alias("fields"),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with text files that :func:`read_lines` reads back in line order."""
    num_partitions = min(get_shuffle_partitions(lines.sparkSession), _MAX_PARTS)
    sorted_lines = lines.repartitionByRange(
        num_partitions, "line_no"
    ).sortWithinPartitions("line_no")
    sorted_lines.select("raw_line").write.mode("overwrite").text(path, lineSep="\n")


def split_id_lists(df: DataFrame) -> DataFrame:
    """Split ID list strings into arrays on each space. This is lossless and preserves nulls."""
    list_columns = [
        name for name, dtype in df.dtypes if name in LIST_FIELDS and dtype == "string"
    ]
    return df.withColumns({name: F.split(name, " ") for name in list_columns})


def parse_delivered_table(delivery: DataFrame, table: str) -> DataFrame:
    """Parse one table's lines from a delivery's ``file_name`` and ``raw_line`` rows."""
    lines = delivery.filter(col("file_name") == file_name(table))
    return parse_lines(lines.select("line_no", "split", "raw_line"), table)


def validate_lines(delivery: DataFrame) -> DataFrame:
    """Add each delivered line's ``field_count`` and ``verdict``: ok, or the first failed check."""
    expected_count = coalesce(
        *(
            when(col("file_name") == file_name(table), len(fields))
            for table, fields in FILE_FIELDS.items()
        )
    )
    status = (
        when(_is_blank(), "blank")
        .when(~col("field_count").eqNullSafe(expected_count), "field_count")
        .when(col("raw_line").startswith("\t"), "no_id")
        .otherwise("ok")
    )
    with_counts = delivery.withColumn(
        "field_count", regexp_count("raw_line", lit("\t")) + 1
    )
    return with_counts.withColumn("verdict", status)


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Add ``entity_id`` and ``vec`` to non-blank lines; ``vec`` is null if a number is invalid."""
    has_non_numeric = array_join("parts", " ").rlike(rf" (?!{DECIMAL_PATTERN}(?: |\z))")
    vector = F.slice("parts", 2, F.size("parts")).try_cast("array<double>")
    has_overflow = max_abs(col("vec")).eqNullSafe(math.inf)
    return (
        lines.filter(col("raw_line").rlike(f"[^{WHITE_SPACE}]"))
        .withColumn("parts", pieces(col("raw_line")))
        .withColumns(
            {"entity_id": get("parts", 0), "vec": when(~has_non_numeric, vector)}
        )
        # The explode blocks predicate pushdown on ``vec``, which would repeat the parsing.
        .withColumn("vec", explode(array(when(~has_overflow, col("vec")))))
        .drop("parts")
    )


def get_latest_vectors(vectors: DataFrame) -> DataFrame:
    """Return the ``vec`` from the last valid line for each ``entity_id``."""
    valid_line_no = when(col("vec").isNotNull(), col("line_no"))
    latest = vectors.groupBy("entity_id").agg(max_by("vec", valid_line_no).alias("vec"))
    return latest.filter(col("vec").isNotNull())

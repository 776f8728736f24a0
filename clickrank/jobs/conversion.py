"""Jobs that convert raw dataset text files to tables and export tables back to text.

Quote characters are treated as literal text unless the job is given a ``quote``.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    count,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from clickrank.plans.frames import run_concurrently, union
from clickrank.plans.lineage import resolve_output_dir
from clickrank.plans.numbering import number_rows
from clickrank.sources import text_files
from clickrank.sources.dataset import Dataset
from clickrank.sources.schemas import FILE_FIELDS, LIST_FIELDS, NEWS_FIELDS, SPLITS


def scan_news_files(
    spark: SparkSession,
    input_dir: str,
    size: str = "small",
    splits: Sequence[str] = SPLITS,
    quote: str | None = None,
) -> DataFrame:
    """Read the catalogue files, adding a per-split row number ``ord``.

    Row order matters because deduplication keeps the last record for each article.
    """
    news_df = _scan_splits(spark, input_dir, size, splits, "news", quote)
    return number_rows(news_df, ["line_no"], "ord", "split").select(
        "split", "ord", *NEWS_FIELDS
    )


def scan_behavior_files(
    spark: SparkSession,
    input_dir: str,
    size: str = "small",
    splits: Sequence[str] = SPLITS,
    quote: str | None = None,
) -> DataFrame:
    """Read the click-log files, parsing ``history`` and ``impressions`` as arrays."""
    behaviors_df = _scan_splits(spark, input_dir, size, splits, "behaviors", quote)
    return behaviors_df.select("split", *FILE_FIELDS["behaviors"])


def scan_entity_vectors(
    spark: SparkSession, path: str, output_dir: str | None = None
) -> DataFrame:
    """Read a vector file into one row per entity, quarantining lines with invalid numbers."""
    output = Dataset.for_output(spark, output_dir, "entities")
    parsed_df = text_files.parse_vector_lines(text_files.read_lines(spark, path))
    rejected_df = parsed_df.filter(isnull("vec")).select("line_no", "raw_line")
    output.write("rejected_vector_lines", rejected_df)
    return text_files.get_latest_vectors(parsed_df)


def convert_dataset(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    size: str = "small",
    splits: Sequence[str] = SPLITS,
    quote: str | None = None,
) -> DataFrame:
    """Convert each split's catalogue and click log to tables, and return the written rows.

    Existing output for these splits is overwritten. The files are read once, without a shuffle.
    """
    output = Dataset.for_output(spark, output_dir, "converted")
    written_dfs = output.replace_splits(
        splits, partial(_scan, spark, input_dir, size, quote=quote)
    )
    for split in splits:
        output.mark_own_numbering(split)
    return union(_to_common_schema(df, table) for (_, table), df in written_dfs.items())


def ingest_for_exploration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    size: str = "small",
    split: str = "train",
    quote: str | None = None,
) -> DataFrame:
    """Load a split and its entity vectors into three flat tables; return row and element counts.

    A null history is written as an array of one empty string, so ``explode`` keeps the row.
    """
    output = Dataset.for_output(spark, output_dir, "exploration")
    vector_path = text_files.get_download_path(
        input_dir, size, split, text_files.ENTITY_FILE
    )
    scan = partial(_scan, spark, input_dir, size, split, quote=quote)
    non_null_history = coalesce("history", array(lit("")))
    scan_vectors = partial(scan_entity_vectors, spark, vector_path, output.root)
    written_dfs = run_concurrently(
        spark,
        lambda: output.write("news", scan("news")),
        lambda: output.write(
            "behaviors", scan("behaviors").withColumn("history", non_null_history)
        ),
        lambda: output.write("entity_vectors", scan_vectors()),
    )
    element_counts = {
        "news": sum(isnotnull(name).cast("int") for name in NEWS_FIELDS),
        "behaviors": sum(coalesce(array_size(name), lit(0)) for name in LIST_FIELDS),
        "entity_vectors": F.size("vec"),
    }
    return union(
        df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(elements_per_row), lit(0)).alias("element_count"),
        )
        for (table, elements_per_row), df in zip(element_counts.items(), written_dfs)
    )


def export_text_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: str = "small",
    splits: Sequence[str] = SPLITS,
    quote: str = '"',
) -> DataFrame:
    """Export each split's catalogue and click log as quoted text, and return the lines read back.

    The output follows the raw dataset layout, with each file written as a directory of part files
    in line order, and overwrites existing output. Line breaks within values are replaced by spaces.
    The job fails if the round trip changes a value in any other way.
    """
    dataset = Dataset(spark, data_dir)
    root = resolve_output_dir(spark, output_dir, "text")

    def export_table(split: str, table: str) -> tuple[DataFrame, DataFrame]:
        path = text_files.get_download_path(
            root, size, split, text_files.file_name(table)
        )
        lines_df = text_files.format_lines(dataset.lines(table, split), table, quote)
        text_files.write_lines(lines_df, path)
        parsed_df = text_files.with_parsed_fields(
            text_files.read_lines(spark, path), table, quote
        )
        parsed_df = parsed_df.select(
            "line_no", "raw_line", array(*FILE_FIELDS[table]).alias("fields")
        )
        metadata = {"split": split, "table_name": table, "file": f"{split}/{table}"}
        metadata_cols = {name: lit(value) for name, value in metadata.items()}
        return lines_df.withColumns(metadata_cols), parsed_df.withColumns(metadata_cols)

    targets = product(dict.fromkeys(splits), FILE_FIELDS)
    written_df, readback_df = map(
        union,
        zip(
            *run_concurrently(
                spark, *(partial(export_table, *target) for target in targets)
            )
        ),
    )
    readback_df = number_rows(readback_df, ["line_no"], "ord", within="file")
    expected, actual = run_concurrently(
        spark, *(partial(_compute_checksums, df) for df in (written_df, readback_df))
    )
    if mismatched := sorted({file for file, *_ in expected ^ actual}):
        raise ValueError(
            f"the files of {mismatched} in {root} do not read back as they were written"
        )
    return readback_df.select("split", "table_name", "ord", "raw_line", "fields")


def _compute_checksums(lines: DataFrame) -> set[tuple]:
    """Return the row count and the sum of the ``fields`` hashes for each ``file``."""
    row_hash = xxhash64(array_join("fields", "\n", "")).cast("decimal(20)")
    return set(
        map(tuple, lines.groupBy("file").agg(count("*"), F.sum(row_hash)).collect())
    )


def _to_common_schema(rows: DataFrame, table: str) -> DataFrame:
    array_cols = [name for name in FILE_FIELDS[table] if name in LIST_FIELDS]
    fields = array(*(name for name in FILE_FIELDS[table] if name not in array_cols))
    return rows.select(
        "split", lit(table).alias("table_name"), fields.alias("fields"), *array_cols
    )


def _scan_splits(
    spark: SparkSession,
    input_dir: str,
    size: str,
    splits: Sequence[str],
    table: str,
    quote: str | None,
) -> DataFrame:
    scans = (
        partial(_scan, spark, input_dir, size, split, table, quote) for split in splits
    )
    return union(run_concurrently(spark, *scans))


def _scan(
    spark: SparkSession,
    input_dir: str,
    size: str,
    split: str,
    table: str,
    quote: str | None,
) -> DataFrame:
    path = text_files.get_download_path(
        input_dir, size, split, text_files.file_name(table)
    )
    lines_df = text_files.read_lines(spark, path).withColumn("split", lit(split))
    return text_files.parse_lines(lines_df, table, quote)

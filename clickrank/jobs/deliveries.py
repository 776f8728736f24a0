"""Incremental ingestion of data deliveries. Each job is idempotent for a given delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    struct,
    when,
)

from clickrank.operators.catalogue import (
    ARTICLE_KEY,
    find_changed_articles,
    get_latest_articles,
)
from clickrank.operators.profiling import stored_sizes
from clickrank.plans.frames import run_concurrently
from clickrank.plans.lineage import resolve_output_dir
from clickrank.plans.numbering import number_rows
from clickrank.sources import folders
from clickrank.sources.appends import append_delivery
from clickrank.sources.daily_items import DailyItems
from clickrank.sources.dataset import Dataset
from clickrank.sources.increments import UpsertTable
from clickrank.sources.sample_store import SampleStore
from clickrank.sources.schemas import NEWS_FIELDS, SPLITS
from clickrank.sources.text_files import parse_delivered_table, validate_lines


def convert_checked_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a delivery's valid lines, quarantine the rest, and return the validation results."""
    output = Dataset.for_output(spark, output_dir, "delivery")
    validated_df = validate_lines(Dataset(spark, data_dir).table("delivery_lines"))
    is_valid = col("verdict") == "ok"

    def parse_valid_lines(split: str, table: str) -> DataFrame:
        return parse_delivered_table(
            validated_df.filter((col("split") == split) & is_valid), table
        )

    run_concurrently(
        spark,
        lambda: output.replace_splits(SPLITS, parse_valid_lines),
        lambda: output.write("quarantine", validated_df.filter(~is_valid)),
    )
    return validated_df.drop("raw_line")


def replace_stored_split(
    spark: SparkSession, data_dir: str, store_dir: str, split: str = "dev"
) -> DataFrame:
    """Overwrite one stored split with the delivered data, and return the resulting table sizes."""
    store = Dataset(spark, store_dir)
    delivery_df = (
        Dataset(spark, data_dir).table("delivery_lines").filter(col("split") == split)
    )
    store.replace_splits(
        [split], lambda _, table: parse_delivered_table(delivery_df, table)
    )
    return stored_sizes(store.news(), store.behaviors())


def upsert_catalogue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert delivered articles into the catalogue, and return each article with its change type.

    A new store is seeded from the catalogue in ``data_dir``. Only changed articles are written.
    """
    dataset = Dataset(spark, data_dir)
    fields = NEWS_FIELDS[1:]
    schema = ", ".join(f"{name} string" for name in (*ARTICLE_KEY, *fields, "change"))
    target = UpsertTable(
        spark, resolve_output_dir(spark, store_dir, "catalogue"), schema, ARTICLE_KEY
    )
    if target.is_new():
        target.add(
            get_latest_articles(dataset.news(), *fields).withColumn(
                "change", lit("inserted")
            )
        )
    incoming_df = get_latest_articles(
        parse_delivered_table(dataset.table("delivery_lines"), "news"), *fields
    )
    increment_id = target.add(find_changed_articles(incoming_df, target.read()))
    change_type = when(col("increment") == increment_id, col("change")).otherwise(
        "unchanged"
    )
    merged_df = target.read().withColumn("change", change_type)
    return merged_df.select("split", "id", "category", "title", "abstract", "change")


def append_daily_interactions(
    spark: SparkSession, data_dir: str, table_dir: str
) -> DataFrame:
    """Append the click log to the daily impressions table, and return the row count per day.

    Line numbers restart in each converted raw dataset, so those deliveries are identified by
    their content.
    """
    dataset = Dataset(spark, data_dir)
    table = DailyItems(spark, table_dir)
    converted_splits = [split for split in SPLITS if dataset.has_own_numbering(split)]
    for split in converted_splits:
        table.add_self_numbered(dataset.behaviors(split))
    table.add(dataset.behaviors().filter(~col("split").isin(converted_splits)))
    return table.totals()


def refresh_training_set(
    spark: SparkSession,
    store_dir: str,
    delivery_dir: str,
    split: str = "train",
    delivery_name: str | None = None,
) -> DataFrame:
    """Append a delivery's raw files to a stored split, and incrementally refresh its samples.

    The store is a converted dataset directory with samples under ``samples/``, as in a work
    directory. Only affected data is written: the delivery's rows, its new or edited articles, and
    existing log rows that reference a new article. Each sample is returned with its row's position
    in the log and its ``change`` relative to the baseline taken before the first delivery.
    """
    store = Dataset(spark, store_dir)
    marker_path = f"{split}/refresh.json"
    sample_store = SampleStore(spark, folders.join(store_dir, "samples"))
    if not store.record(marker_path):
        initial_samples = sample_store.refresh(store, split)
        fingerprints_df = initial_samples.digests(fingerprints=True).select(
            "line_no", "pos", "fingerprint"
        )
        store.write_split("first_samples", split, fingerprints_df)
        store.write_record(marker_path, {"first_samples": initial_samples.count})

    append_delivery(store, split, delivery_dir, delivery_name)
    current_samples = sample_store.refresh(store, split)

    baseline_df = spark.read.parquet(store.path("first_samples", split)).toDF(
        "line_no", "pos", "before"
    )
    positions_df = number_rows(
        store.behaviors(split).select("line_no"), ["line_no"], "log_place"
    )
    change_type = (
        when(isnull("before"), "added")
        .when(col("before") == col("fingerprint"), "unchanged")
        .otherwise("changed")
    )
    lines_df = _with_positions_and_fingerprints(
        current_samples.lines, positions_df, baseline_df
    )
    extra_cols = ("log_place", "before")
    digests_df = replace(current_samples, lines=lines_df).digests(
        fingerprints=True, beside=extra_cols
    )
    return digests_df.select(
        "log_place",
        "pos",
        "label",
        "cand",
        "hist_len",
        "hist_sum",
        change_type.alias("change"),
    )


def _with_positions_and_fingerprints(
    lines: DataFrame, positions_df: DataFrame, first: DataFrame
) -> DataFrame:
    """Add per-sample arrays of log positions (``log_place``) and old fingerprints (``before``).

    The joins run before titles are attached to the rows.
    """
    baseline_by_pos = map_from_entries(collect_list(struct("pos", "before"))).alias(
        "before"
    )
    sample_positions = map_from_arrays("samples.pos", "samples.pos")
    # map_zip_with puts the first map's keys first, in order, so the values align with the samples.
    aligned = map_values(
        map_zip_with(sample_positions, "before", lambda pos, _, before: before)
    )
    joined_df = lines.join(positions_df, "line_no")
    return joined_df.join(
        first.groupBy("line_no").agg(baseline_by_pos), "line_no", "left"
    ).withColumns(
        {"log_place": array_repeat("log_place", size("samples")), "before": aligned}
    )

"""A table of labelled impression items, loaded from log deliveries, partitioned by split and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_string,
    isnull,
    lit,
    nvl,
    raise_error,
    when,
    xxhash64,
)

from clickrank.functions.text import log_time
from clickrank.operators.impressions import (
    ImpressionFilter,
    parse_id_list,
    explode_impressions,
)
from clickrank.plans.frames import content_digest
from clickrank.plans.numbering import number_rows
from clickrank.sources import folders

UNKNOWN_DAY = "unknown"

_DAY_KEY = ("split", "shown_day")
_LINE_KEY = ["line_no", "delivery", "split"]
_SCHEMA = (
    "line_no bigint, delivery bigint, line_hash bigint, user_id string, pos int, item_id string, "
    "label int, split string, shown_day string"
)


class DailyItems:
    """An append-only table that writes all items of a log line to the same file.

    Late-arriving lines are appended to their day's partition without a rewrite. Loads are
    idempotent: replaying a complete or interrupted delivery adds only the missing lines. A line is
    identified by its split, its ``line_no`` and the ``delivery`` that the number is scoped to.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def add_self_numbered(self, log_df: DataFrame) -> None:
        """:meth:`add` a log whose line numbers restart, with its content hash as delivery ID."""
        numbered_df = number_rows(log_df, ["line_no"], "place")
        log_df = numbered_df.withColumn("line_no", col("place")).drop("place")
        self.add(log_df, content_digest(log_df))

    def add(self, log_df: DataFrame, delivery_id: int = 0) -> None:
        """Append the items of the log lines that are not yet in the table.

        Logs with continuous line numbering share one ``delivery_id``. If a day already contains
        the same line number with different content, the job fails and writes nothing.
        """
        day = log_time(col("shown_at")).cast("date").cast("string")
        lines_df = ImpressionFilter.LABELLED.lines(log_df).withColumns(
            {
                "shown_day": nvl(day, lit(UNKNOWN_DAY)),
                "delivery": lit(delivery_id).cast("long"),
                "line_hash": xxhash64(
                    "user_id", "shown_at", parse_id_list(log_df, "impressions")
                ),
            }
        )
        if folders.exists(self.spark, self.path):
            conflict_msg = format_string(
                "line %d of %s is stored with other content", "line_no", "split"
            )
            is_new = when(
                col("stored_hash") != col("line_hash"), raise_error(conflict_msg)
            )
            joined_df = lines_df.join(self._lines_near(lines_df), _LINE_KEY, "left")
            lines_df = joined_df.filter(is_new.otherwise(isnull("stored_hash")))
        # Rebalancing coalesces a small day into one file and splits a large one across many tasks.
        rebalanced_df = lines_df.hint("rebalance", *_DAY_KEY).sortWithinPartitions(
            *_DAY_KEY, "line_no"
        )
        writer = explode_impressions(
            rebalanced_df, *_LINE_KEY, "line_hash", "user_id", "shown_day"
        ).write
        writer.option("maxRecordsPerFile", 0).parquet(
            self.path, "append", list(_DAY_KEY)
        )

    def read(self) -> DataFrame:
        """Return one row per stored item."""
        return folders.read_table(self.spark, _SCHEMA, self.path)

    def totals(self) -> DataFrame:
        """Count ``log_lines``, ``items`` and ``positives`` per split and day."""
        return (
            self.read()
            .groupBy(*_DAY_KEY)
            .agg(
                count_distinct("delivery", "line_no").alias("log_lines"),
                count("*").alias("items"),
                count_if(col("label") == 1).alias("positives"),
            )
        )

    def _lines_near(self, lines_df: DataFrame) -> DataFrame:
        """Read only the stored lines within a delivery's partitions and line number range."""
        partition_key = concat_ws("/", *_DAY_KEY)
        bounds_df = lines_df.agg(
            collect_set(partition_key), F.min("line_no"), F.max("line_no")
        )
        [(partitions, min_line, max_line)] = bounds_df.collect()
        existing_df = self.read().filter(
            partition_key.isin(partitions) & col("line_no").between(min_line, max_line)
        )
        return existing_df.select(
            *_LINE_KEY, col("line_hash").alias("stored_hash")
        ).distinct()

"""Jobs that version the catalogue and behavior log as numbered generations.

Any job can use a versioned ``store_dir`` as its data directory and reads the generation that is
current when it starts. Jobs that overwrite splits in a store publish a new generation to it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickrank.operators.profiling import stored_sizes
from clickrank.plans.frames import create_local_df
from clickrank.sources.dataset import Dataset
from clickrank.sources.generations import GenerationStore
from clickrank.sources.schemas import SPLITS
from clickrank.sources.text_files import parse_delivered_table, split_id_lists


def publish_dataset(
    spark: SparkSession, data_dir: str, store_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Publish splits from ``data_dir`` as the store's next generation and return its summary."""
    dataset = Dataset(spark, data_dir)
    store = Dataset(spark, store_dir)
    store.publish_splits(
        splits, lambda split, table: split_id_lists(dataset.lines(table, split))
    )
    return describe_generation(spark, store_dir)


def publish_delivery(
    spark: SparkSession, data_dir: str, store_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Publish a generation that overwrites ``splits`` with delivered rows; return its summary."""
    delivery_df = Dataset(spark, data_dir).table("delivery_lines")
    Dataset(spark, store_dir).publish_splits(
        splits,
        lambda split, table: parse_delivered_table(
            delivery_df.filter(col("split") == split), table
        ),
    )
    return describe_generation(spark, store_dir)


def describe_generation(
    spark: SparkSession, store_dir: str, generation: int | None = None
) -> DataFrame:
    """Return a generation's row and distinct id counts, plus the list of readable generations.

    Defaults to the current generation.
    """
    pointer = GenerationStore(spark, store_dir).pointer()
    generation = pointer.current if generation is None else generation
    store = Dataset(spark, store_dir, generation)
    return stored_sizes(store.news(), store.behaviors()).select(
        "split",
        "table_name",
        lit(generation).cast("int").alias("generation"),
        lit(sorted(pointer.tables)).cast("array<int>").alias("readable"),
        "row_count",
        "distinct_ids",
    )


def roll_back_dataset(
    spark: SparkSession, store_dir: str, generation: int | None = None
) -> DataFrame:
    """Roll back to an earlier generation (the previous one by default) and return its summary."""
    current_generation = GenerationStore(spark, store_dir).roll_back(generation)
    return describe_generation(spark, store_dir, current_generation)


def expire_generations(spark: SparkSession, store_dir: str, keep: int = 0) -> DataFrame:
    """Expire old generations and list the unreferenced directories.

    The current generation and the ``keep`` most recent others are retained. A directory is
    ``freed`` if this process wrote it. The store's owner should delete the rest once no publish
    is in progress.
    """
    unreferenced_dirs = GenerationStore(spark, store_dir).expire(keep)
    return create_local_df(
        spark, unreferenced_dirs.items(), "folder string, freed boolean"
    )

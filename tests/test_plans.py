"""Test that query plans prune scans, minimize shuffles and spread skewed keys across tasks."""

import re
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from clickrank.jobs import preparation
from clickrank.models import registry
from clickrank.operators.scoring import score_impressions
from clickrank.plans import vector_table
from clickrank.plans.lineage import get_checkpoint_dir
from clickrank.plans.lookup import Lookup
from clickrank.plans.numbering import number_rows
from clickrank.plans.sizes import BROADCAST_LIMIT_KEY
from clickrank.plans.vector_table import VectorTable
from clickrank.sources.dataset import Dataset
from tests.helpers import get_query_plan, rows, settings

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(preparation.assign_batches(spark, awkward_dir))
    assert "EqualTo(split,train)" in plan
    assert "ReadSchema: struct<line_no:bigint,split:string,impressions:string>" in plan


def test_large_models_share_one_cogroup_without_checkpointing_log(
    spark, awkward_dir, without_broadcasts
):
    dataset = Dataset(spark, awkward_dir)
    scorer = registry.load(dataset, "two_tower").scorer()
    scored_df = score_impressions(dataset.behaviors(), {"one": scorer, "other": scorer})
    plan = get_query_plan(scored_df)
    assert len(re.findall(r"^\(\d+\) FlatMapCoGroupsInArrow", plan, re.MULTILINE)) == 1
    assert "ExistingRDD" not in plan
    assert set(rows(scored_df.selectExpr("one = other"))) == {(True,), (None,)}


def test_lookup_broadcast_depends_only_on_measured_size(spark):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    for limit, expected in {5_000: False, 20_000: True}.items():
        with settings(spark, {BROADCAST_LIMIT_KEY: limit}):
            assert Lookup(lookup_df, ["id"]).is_broadcast == expected


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_spread_across_partitions(
    spark, without_broadcasts, hot_key
):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 1000)
    facts_df = spark.range(900_000).withColumn("key", join_key)
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    with settings(spark, FIXED_PARTITIONS):
        joined_df = Lookup(lookup_df, ["key"]).join(facts_df)
        partition_stats = rows(
            joined_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("value"))
        )
    _, counts, sums = zip(*partition_stats)
    assert sum(counts) == 900_000 and max(counts) < 900_000 / 6
    assert sum(sums) == facts_df.filter("key < 500").agg(2 * F.sum("key")).first()[0]


def test_block_receives_only_required_vectors(spark, without_broadcasts, monkeypatch):
    def get_first_component(batch, vectors):
        values = vectors.matrix[vectors.find(batch["key"]), 0]
        return [pa.array(values), pa.repeat(len(vectors.matrix), len(batch))]

    monkeypatch.setattr(vector_table, "BLOCK_BYTES", 3200)
    vec = array(col("id") / 2).alias("vec")
    table = VectorTable(spark.range(6000).select(col("id").alias("key"), vec), width=1)
    facts_df = spark.range(6000).selectExpr("if(id % 3 = 0, 7, id) AS key")
    actual = rows(
        table.apply(
            facts_df,
            array("key"),
            get_first_component,
            ["key"],
            "x double, held bigint",
        )
    )
    assert Counter(key for key, _, _ in actual) == Counter(
        key for (key,) in rows(facts_df)
    )
    assert all(
        value == key / 2 and vector_count <= 400 for key, value, vector_count in actual
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(5000).selectExpr("id % 3 = 0 AS group", "hex(id) AS key")
    with settings(spark, FIXED_PARTITIONS):
        numbered_df = number_rows(df, ["key"], "number", "group").select(
            "group", "key", "number"
        )
        actual = sorted(rows(numbered_df.withColumn("task", spark_partition_id())))
    assert [row[2] for row in actual] == [*range(3333), *range(1667)]
    assert max(Counter(row[3] for row in actual).values()) < 1000


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

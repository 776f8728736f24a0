"""Test that tables over the broadcast limit broadcast hot rows instead of copying them per block."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit

from clickrank.plans import blocks, lookup, vector_table
from clickrank.plans.lookup import Lookup
from clickrank.plans.sizes import BROADCAST_LIMIT_KEY
from clickrank.plans.vector_table import VectorTable
from tests.helpers import get_query_plan, rows, settings

LIMIT = 8000
# 2,000 distinct keys, followed by repeats of the first 50 (the hot keys).
KEYS = [*range(2000), *(i % 50 for i in range(4000))]


@pytest.fixture
def supplied(spark, monkeypatch):
    """Capture the shuffled copies and the broadcast rows of each joined table."""
    captured, original_fn = [], blocks._supplied
    monkeypatch.setattr(blocks, "SPOOL_BYTES", 1000 * 512)
    monkeypatch.setattr(vector_table, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(lookup, "GATHERED_BYTES", 8000)
    monkeypatch.setattr(
        blocks,
        "_supplied",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    with settings(
        spark, {BROADCAST_LIMIT_KEY: LIMIT, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield captured


def run_lookup(spark, keys):
    def get_first_component(batch, vectors):
        assert len(vectors.keys.unique()) == len(vectors.keys)
        return [pa.array(vectors.matrix[vectors.find(batch["key"]), 0])]

    table = VectorTable(
        spark.range(2000).selectExpr("id AS key", "array(id / 2) AS vec"), 1
    )
    facts_df = spark.createDataFrame(pa.table({"key": keys}))
    result_df = table.apply(
        facts_df, array("key"), get_first_component, ["key"], "x double"
    )
    assert sorted(rows(result_df)) == sorted((key, key / 2) for key in keys)
    return table


def test_broadcasts_hot_rows_and_shuffles_other_rows_once(spark, supplied):
    run_lookup(spark, KEYS)
    [(shuffled_df, broadcast)] = supplied
    assert sorted(broadcast.value["key"].to_pylist()) == list(range(50))
    assert shuffled_df.count() == 1950


def test_broadcast_stays_within_limit_when_all_rows_are_hot(spark, supplied):
    size = run_lookup(spark, [i % 2000 for i in range(8000)]).size
    [(_, broadcast)] = supplied
    assert 0 < len(broadcast.value) * size.bytes / size.rows <= LIMIT


def test_gather_handles_hot_rare_and_missing_keys(spark, supplied):
    lookup_df = spark.range(1990).selectExpr(
        "string(id) AS item", "array(int(id), 1) AS tokens"
    )
    facts_df = spark.createDataFrame(
        pa.table({"no": range(len(KEYS)), "item": list(map(str, KEYS))})
    )
    lookup_keys = array("item", lit(None))
    result_df = Lookup(lookup_df, ["item"]).gather(facts_df, "no", lookup_keys, ["no"])
    assert sorted(rows(result_df.select("no", "found.tokens"))) == [
        (i, [[key, 1] if key < 1990 else None, None]) for i, key in enumerate(KEYS)
    ]
    assert len(supplied[0][1].value) > 0


def test_broadcast_rows_are_excluded_from_both_join_sides(spark, supplied):
    run_lookup(spark, KEYS)
    [(shuffled_df, _)] = supplied
    assert get_query_plan(shuffled_df).count("Join type: LeftAnti") == 2

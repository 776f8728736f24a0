"""Lookups on tables over the broadcast limit use bounded replication and small batches."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, spark_partition_id

from clickrank.jobs import evaluation, vectors
from clickrank.plans import blocks, vector_table
from clickrank.plans.sizes import BROADCAST_LIMIT_KEY
from clickrank.plans.vector_table import VectorTable
from clickrank.sources.dataset import Dataset
from tests.helpers import assert_rows, get_query_plan, rows, settings

# Large enough to broadcast the word vectors, but not one vector per row of the long catalogue.
BROADCAST_WORDS_ONLY = {BROADCAST_LIMIT_KEY: 10_000_000}
# Large enough for the word vectors and the longer catalogue's tokens, but not its vectors.
BROADCAST_WORDS_AND_TOKENS = {BROADCAST_LIMIT_KEY: 16_000_000}


@pytest.fixture(scope="module")
def long_catalogue_dir(spark, awkward_dir, tmp_path_factory):
    """Copy the edge-case tables, adding 20,000 catalogue rows for articles with no impressions."""
    source = Dataset(spark, awkward_dir)
    target = Dataset(spark, tmp_path_factory.mktemp("long"))
    for name in ("behaviors", "model_words", "model_weights"):
        target.write(name, source.table(name))
    extra_df = spark.range(20_000).selectExpr(
        "id + 1000000 AS line_no", "'dev' AS split", "concat('unseen', id % 7) AS id"
    )
    target.write(
        "news", source.table("news").unionByName(extra_df, allowMissingColumns=True)
    )
    return target.root


@pytest.fixture(scope="module")
def longer_catalogue_dir(spark, awkward_dir, long_catalogue_dir, tmp_path_factory):
    """Copy the long catalogue, adding another 40,000 rows for articles with no impressions."""
    source = Dataset(spark, long_catalogue_dir)
    target = Dataset(spark, tmp_path_factory.mktemp("longer"))
    for name in ("behaviors", "model_words", "model_weights"):
        target.write(name, source.table(name))
    target.write("id_vectors", Dataset(spark, awkward_dir).table("id_vectors"))
    extra_df = spark.range(40_000).selectExpr(
        "id + 2000000 AS line_no", "'dev' AS split", "'x' AS id"
    )
    target.write(
        "news", source.table("news").unionByName(extra_df, allowMissingColumns=True)
    )
    return target.root


def run_lookup(spark, facts_df, near=None):
    """Return (key, value, partition ID, local vector count) rows and the total vectors sent."""
    vectors_sent = spark.sparkContext.accumulator(0)

    def count_vectors(batch):
        vectors_sent.add(len(batch))
        return batch

    def lookup_first_value(batch, local_vectors):
        values = local_vectors.matrix[local_vectors.find(batch["key"]), 0]
        return [pa.array(values), pa.repeat(len(local_vectors.matrix), len(batch))]

    table = VectorTable(
        spark.range(1000).selectExpr("id AS key", "array(id / 2) AS vec"),
        1,
        count_vectors,
    )
    result_df = table.apply(
        facts_df,
        array("key"),
        lookup_first_value,
        ["key"],
        "x double, n long",
        near=near,
    )
    return (
        rows(result_df.select("key", "x", spark_partition_id(), "n")),
        vectors_sent.value,
    )


def test_vector_replication_does_not_grow_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(vector_table, "BLOCK_BYTES", 1600)
    cores = spark.sparkContext.defaultParallelism
    actual, vectors_sent = run_lookup(
        spark, spark.range(5000 * cores).selectExpr("id % 1000 AS key")
    )
    assert len(actual) == 5000 * cores and 1000 <= vectors_sent <= 1000 * cores
    assert all(
        value == key / 2 and num_vectors <= 200 for key, value, _, num_vectors in actual
    )


def test_table_over_spool_limit_is_split_into_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_table, "BLOCK_BYTES", 400)
    monkeypatch.setattr(blocks, "SPOOL_BYTES", 100 * 512)
    actual, _ = run_lookup(spark, spark.range(3500).selectExpr("id % 1000 AS key"))
    expected = sorted((i % 1000, i % 1000 / 2) for i in range(3500))
    assert sorted(row[:2] for row in actual) == expected
    assert len({partition_id for _, _, partition_id, _ in actual}) >= 70


@pytest.mark.parametrize(("job", "block_bytes"), [(vectors.encode_histories, 2**28)])
def test_large_catalogue_is_shuffled_as_tokens(
    spark, long_catalogue_dir, monkeypatch, job, block_bytes
):
    expected = rows(job(spark, long_catalogue_dir))
    monkeypatch.setattr(vector_table, "BLOCK_BYTES", block_bytes)
    with settings(spark, BROADCAST_WORDS_ONLY):
        result_df = job(spark, long_catalogue_dir)
        assert re.search("ReadSchema: .*tokens:array<int>", get_query_plan(result_df))
        assert "ExistingRDD" not in get_query_plan(result_df)
        assert_rows(result_df, expected, tolerance=1e-12)


@pytest.mark.parametrize("job", [evaluation.ranking_metrics, vectors.encode_histories])
def test_tokens_within_broadcast_limit_are_not_shuffled(
    spark, longer_catalogue_dir, job
):
    expected = rows(job(spark, longer_catalogue_dir))
    with settings(spark, BROADCAST_WORDS_AND_TOKENS):
        result_df = job(spark, longer_catalogue_dir)
        assert "_block" in get_query_plan(result_df) and "tokens" not in get_query_plan(
            result_df
        )
        assert_rows(result_df, expected, tolerance=1e-12)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.evaluate_models,
        evaluation.quantized_score_drift,
        evaluation.calibrate_scores,
    ],
)
def test_broadcast_tokens_produce_same_results_without_a_join(
    spark, longer_catalogue_dir, monkeypatch, job
):
    expected = rows(job(spark, longer_catalogue_dir))
    monkeypatch.setattr(
        blocks, "_supplied", lambda *_: pytest.fail("a table was joined")
    )
    with settings(spark, BROADCAST_WORDS_AND_TOKENS):
        assert_rows(job(spark, longer_catalogue_dir), expected)

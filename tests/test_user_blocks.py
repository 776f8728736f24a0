"""Each user's vector is sent to roughly one block; skewed users may span several."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from clickrank.models import registry
from clickrank.operators.embeddings import add_cosine_scores
from clickrank.operators.scoring import score_lines
from clickrank.sources.dataset import Dataset
from tests.helpers import rows


@pytest.fixture
def id_vectors(spark, without_broadcasts):
    kind_expr = "if(id < 200, 'user', 'item') AS kind"
    vec_expr = "array_repeat(float(id), 64) AS vec"
    return spark.range(400).selectExpr(
        "string(id % 200) AS owner_id", kind_expr, vec_expr
    )


@pytest.fixture
def pairs(spark):
    """Return user-item pairs for 200 users, skewed so that one user has a third of the rows."""
    user_id_expr = "string(if(id % 3 = 0, 7, id % 200)) AS user_id"
    return spark.range(6000).selectExpr(
        "id AS line_no", user_id_expr, "string(id % 97) AS item_id"
    )


def assert_users_colocated(scored_df):
    parallelism = scored_df.sparkSession.sparkContext.defaultParallelism
    user_partitions = rows(scored_df.select("user_id", spark_partition_id()))
    assert (
        len(user_partitions) == 6000
        and len(set(user_partitions)) <= 200 + 3 * parallelism
    )
    assert (
        max(Counter(partition_id for _, partition_id in user_partitions).values())
        < 1.5 * 6000 / parallelism
    )


def test_pairs_are_partitioned_by_user(pairs, id_vectors):
    assert_users_colocated(add_cosine_scores(pairs, id_vectors))


def test_log_lines_are_partitioned_by_user(spark, awkward_dir, pairs, id_vectors):
    model = replace(
        registry.load(Dataset(spark, awkward_dir), "two_tower"), id_vectors=id_vectors
    )
    log_df = pairs.withColumnRenamed("item_id", "impressions")
    assert_users_colocated(score_lines(log_df, {"score": model.scorer()}, "user_id"))

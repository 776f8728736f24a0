"""Test that ID lists are resolved against a large catalogue without shuffling one row per ID."""

from pyspark.sql.functions import spark_partition_id

from clickrank.operators import samples
from clickrank.operators.catalogue import ARTICLE_KEY
from clickrank.plans import lookup
from clickrank.plans.frames import create_local_df
from clickrank.plans.lookup import Lookup
from clickrank.shape import SampleShape
from tests.helpers import assert_rows, get_query_plan


def test_resolves_histories_in_large_catalogue_without_collect_list(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(lookup, "GATHERED_BYTES", 1)
    titles = [("c", "a/b", [1, 2]), ("b/c", "a", [3]), ("d", "a", [])]
    titles = create_local_df(spark, titles, "id string, split string, title array<int>")
    records = [
        (1, "a", "x d b/c d c"),
        (2, "a/b", "c  d"),
        (3, "a", None),
        (4, "z", "c"),
    ]
    log_df = create_local_df(
        spark, records, "line_no bigint, split string, history string"
    )
    resolved_df = samples.resolve_histories(log_df, Lookup(titles, ARTICLE_KEY), 2)
    assert "collect_list" not in get_query_plan(resolved_df)
    assert_rows(
        resolved_df.select(
            "line_no", "clicks.id", "clicks.title", "dropped_unknown", "dropped_known"
        ),
        [
            (1, ["d", "b/c"], [[], [3]], 2, 1),
            (2, ["c"], [[1, 2]], 1, 0),
            (3, [], [], 0, 0),
            (4, [], [], 1, 0),
        ],
    )


def test_dense_samples_resolve_titles_without_collect_list(spark, without_broadcasts):
    records = [
        (1, "train", [8, 7], [(0, 7, 1), (2, 8, 0)]),
        (2, "train", [], [(1, 7, 0)]),
    ]
    articles = [("N7", "train", 7, [4, 5]), ("N8", "train", 8, [])]
    dense_df = samples.Samples(
        create_local_df(spark, records, samples.SAMPLE_LINES_SCHEMA),
        create_local_df(spark, articles, samples.ARTICLE_TOKENS_SCHEMA),
        SampleShape(3, 2),
    ).dense()
    title, empty = [4, 5, 0], [0, 0, 0]
    assert "collect_list" not in get_query_plan(dense_df)
    assert_rows(
        dense_df,
        [
            (1, 0, "train", 1, title, [empty, title]),
            (1, 2, "train", 0, empty, [empty, title]),
            (2, 1, "train", 0, title, [empty, empty]),
        ],
    )


def test_partition_count_scales_with_log_size(spark, monkeypatch):
    monkeypatch.setattr(samples, "LINES_PER_TASK", 50)
    news_df = create_local_df(
        spark, [(1, "train", "N1")], "line_no bigint, split string, id string"
    )
    log_df = spark.range(2000).selectExpr(
        "id AS line_no",
        "'train' AS split",
        "'N1 N2' AS history",
        "'N1-1' AS impressions",
    )
    lines_df = samples.sample_lines(log_df, samples.build_article_index(news_df), 50)
    partition_sizes = [
        size for _, size in lines_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 100

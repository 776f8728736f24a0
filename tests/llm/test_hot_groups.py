"""Test jobs under skew: a third of the rows are duplicates and every join is a salted shuffle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickrank.llm import jobs
from clickrank.plans import lookup
from tests.helpers import assert_rows
from tests.llm.corpora import generate_text

ROWS, COPIES = 3000, 1000


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("hot-corpus")
    texts = [generate_text(i if i % 3 else 0, 50) for i in range(ROWS)]
    pq.write_table(
        pa.table({"doc_id": range(ROWS), "text": texts}),
        output_dir / "documents.parquet",
    )
    pages = {"page_id": range(ROWS), "url": ["a://b/"] * ROWS, "html": texts}
    pq.write_table(pa.table(pages), output_dir / "pages.parquet")
    return str(output_dir)


@pytest.fixture(autouse=True)
def small_slices(monkeypatch, without_broadcasts):
    monkeypatch.setattr(lookup, "ROWS_PER_SLICE", 200)


def count_matching_rows(df, id_col, condition):
    """Count rows grouped by whether they are duplicates and whether they satisfy ``condition``."""
    flagged_df = df.selectExpr(f"{id_col} % 3 = 0 AS is_copy", f"{condition} AS holds")
    return flagged_df.groupBy("is_copy", "holds").count()


EXPECTED_ONLY_COPIES = [(True, True, COPIES), (False, False, ROWS - COPIES)]


def test_duplicates_form_one_component(spark, hot_dir):
    result_df = jobs.group_near_duplicates(spark, hot_dir)
    assert_rows(
        count_matching_rows(result_df, "doc_id", "component_id = 0"),
        EXPECTED_ONLY_COPIES,
    )


def test_removes_repeated_passage_from_all_duplicates(spark, hot_dir):
    result_df = jobs.cut_repeated_passages(spark, hot_dir)
    assert_rows(
        count_matching_rows(result_df, "doc_id", "n_removed = 50"), EXPECTED_ONLY_COPIES
    )


def test_duplicate_pages_refer_to_last_occurrence(spark, hot_dir):
    result_df = jobs.archive_pages(spark, hot_dir)
    refers_to_last = f"coalesce(refers_to, page_id) = {ROWS - 3}"
    assert_rows(
        count_matching_rows(result_df, "page_id", refers_to_last), EXPECTED_ONLY_COPIES
    )


def test_duplicates_get_dedicated_shard(spark, hot_dir):
    result_df = jobs.balance_shards(spark, hot_dir)
    assert_rows(
        count_matching_rows(result_df, "doc_id", "shard = 0"), EXPECTED_ONLY_COPIES
    )

"""Shard loads match a reference greedy scheduler that assigns each group using a min-heap."""

import heapq
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from clickrank.llm import jobs, sharding
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, read_table_records, rows
from tests.llm.corpora import add_clashing_columns


def reference_shard_loads(sizes, num_shards):
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


@given(
    st.dictionaries(st.integers(0, 60) | st.just(5000), st.integers(1, 200)),
    st.integers(1, 9),
)
def test_bulk_assignment_by_size_matches_sequential_assignment(histogram, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size, num_groups in sorted(histogram.items(), reverse=True):
        assert (
            sharding.assign_to_least_loaded(heap, size, num_groups).total()
            == num_groups
        )
    expected = reference_shard_loads(Counter(histogram).elements(), num_shards)
    assert sorted(load for load, _ in heap) == expected


def test_bulk_assignment_scales_to_a_trillion_equal_groups():
    heap = [(0, 0), (5, 1), (10**11, 2)]
    sharding.assign_to_least_loaded(heap, 7, 10**12)
    assert max(heap)[0] - min(heap)[0] <= 7


def test_job_balances_bytes_colocates_duplicates_and_assigns_contiguous_slots(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr(sharding, "_SIZES_PER_BATCH", 400)
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_table_records(corpus_dir, "documents")
    }
    assignments = jobs.balance_shards(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    group_sizes = Counter()
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "bytes",
        )
        group_sizes[text] += row.size
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        group_sizes
    )
    assert sorted(loads[shard] for shard in range(8)) == reference_shard_loads(
        group_sizes.values(), 8
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_null_groups_and_sizes_are_assigned_regardless_of_partitioning(spark):
    input_rows = [(None, 5), (None, 4), ("a", 8), ("b", 2), ("b", None), ("c", -3)]
    df = add_clashing_columns(
        create_local_df(spark, input_rows, "source string, bytes int")
    )
    assigned_df = sharding.schedule_groups(df.repartition(5), 2, "source", "bytes")
    expected = [(None, 0), (None, 0), ("a", 1), ("b", 1), ("b", 1), ("c", 0)]
    assert_rows(assigned_df.select("source", "shard"), expected)


def test_written_shards_match_manifest_with_duplicate_and_null_ids(spark, tmp_path):
    input_rows = [(1, "aaaa"), (1, "aaaa"), (None, "bb"), (2, None), (3, "")]
    docs = add_clashing_columns(
        create_local_df(spark, input_rows, "doc_id long, text string")
    )
    manifest = sharding.assign_shards(docs, 4).select("doc_id", "shard", "slot")
    expected = [(1, 0, 0), (1, 0, 1), (None, 1, 0), (2, 2, 0), (3, 2, 1)]
    assert_rows(manifest, expected)
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert Counter(rows(written_df)) == Counter(row[:2] for row in expected)

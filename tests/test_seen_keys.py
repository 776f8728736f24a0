"""Test SeenKeys for exact membership, file skipping and stream deduplication without a state store."""

import random

import pytest

from clickrank.models import registry
from clickrank.plans.frames import create_local_df
from clickrank.plans.lineage import ScratchSpace
from clickrank.sources import folders, seen_keys
from clickrank.sources.dataset import Dataset
from clickrank.sources.schemas import TABLE_SCHEMAS
from clickrank.sources.seen_keys import SeenKeys
from clickrank.streaming.requests import ScoreRequestsOnce
from tests.helpers import rows


def keys(spark, values):
    return create_local_df(spark, zip(values), "key bigint")


def find_seen_keys(store, values, upto=None, scratch=None):
    matched_df = store.among(
        keys(store.spark, values), scratch or ScratchSpace(store.spark), upto
    )
    return sorted(key for (key,) in rows(matched_df))


@pytest.mark.parametrize("keys_per_bucket", [seen_keys.KEYS_PER_BUCKET, 10**6])
def test_membership_is_exact_across_compaction_even_with_saturated_filters(
    spark, tmp_path, monkeypatch, keys_per_bucket
):
    monkeypatch.setattr(seen_keys, "KEYS_PER_BUCKET", keys_per_bucket)
    monkeypatch.setattr(seen_keys, "_BUCKETS_PER_FILE", 4)
    rng = random.Random(0)
    store = SeenKeys(spark, tmp_path, compact_after=2)
    random_keys = [rng.randrange(-(2**63), 2**63) for _ in range(40_000)]
    for batch in (
        random_keys[:9000],
        [None],
        [*random_keys[9000:20_000], -(2**63)],
        [2**63 - 1, 0],
    ):
        store.add(keys(spark, batch))
    boundary_keys = [-(2**63), 2**63 - 1, 0]
    scratch = ScratchSpace(spark)
    stored_keys = [*random_keys[:20_000:50], *boundary_keys]
    assert find_seen_keys(
        store, [*stored_keys, *random_keys[20_000:], None], scratch=scratch
    ) == sorted(stored_keys)
    false_positives = scratch.read("key bigint", "suspects").count() - len(stored_keys)
    assert false_positives < 60 if keys_per_bucket < 10**6 else false_positives > 10_000
    assert find_seen_keys(
        store, [random_keys[0], random_keys[9000], *boundary_keys], upto=1
    ) == [random_keys[0]]
    assert store.read().count() == 20_003


def test_keys_above_stored_range_skip_file_reads_and_directory_listing(
    spark, tmp_path, monkeypatch
):
    store = SeenKeys(spark, tmp_path)
    monkeypatch.delattr(folders, "children")
    for batch_id in range(2):
        store.add(keys(spark, range(100 * batch_id, 100 * batch_id + 100)), batch_id)
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("corrupted on purpose")
    assert find_seen_keys(store, range(200, 300), upto=1) == []


def test_stateless_stream_is_exactly_once_after_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def append_requests(*request_ids):
        # Synthetic requests.
        requests = [(request_id, None, [5], [[7]]) for request_id in request_ids]
        create_local_df(spark, requests, TABLE_SCHEMAS["score_requests"]).write.parquet(
            input_dir, "append"
        )

    def fail_on_answers_write(spark, path, record):
        if "/answers/" in path:
            raise OSError("stopped")
        original_write(spark, path, record)

    model = registry.load(Dataset(spark, awkward_dir), "attention")
    job = ScoreRequestsOnce(spark, tmp_path, model)
    input_dir = str(tmp_path / "in")
    original_write = folders.write_record
    append_requests(1, 1, 5)
    job.run(input_dir)
    append_requests(3, 5, 9)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(folders, "write_record", fail_on_answers_write)
        job.run(input_dir)
    assert SeenKeys(spark, tmp_path / "seen_ids").holds(1) and job.result().count() == 2
    append_requests(1, 3, 10)
    assert sorted(rows(job.run(input_dir).select("request_id"))) == [
        (1,),
        (3,),
        (5,),
        (9,),
        (10,),
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()

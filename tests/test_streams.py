"""Streaming jobs handle late and duplicate rows, even when Spark replays a batch after a crash.

All input rows are synthetic.
"""

from datetime import datetime

import pytest

from clickrank.jobs import preparation, streams
from clickrank.models import registry
from clickrank.plans.frames import create_local_df
from clickrank.plans.sizes import BROADCAST_LIMIT_KEY, DEFAULT_BROADCAST_BYTES
from clickrank.shape import SampleShape
from clickrank.sources.dataset import Dataset
from clickrank.sources.schemas import TABLE_SCHEMAS
from clickrank.streaming.histories import UpsertClickHistories
from clickrank.streaming.ingestion import AppendSamples, UpsertCatalogue
from clickrank.streaming.monitoring import MonitorHourlyQuality, MonitorRunProgress
from clickrank.streaming.requests import ScoreRequestsOnce
from tests import brute_force
from tests.helpers import assert_rows, read_table_records, rows, settings


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the output is written."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on one batch of rows, simulate a crash, and restart it with a second batch."""

    def run(job, early_rows, late_rows):
        for batch in (early_rows, late_rows):
            batch_df = create_local_df(
                spark, batch, TABLE_SCHEMAS[job.source_table]
            ).coalesce(2)
            batch_df.write.parquet(str(tmp_path / "inbox"), "append")
            result = job.run(tmp_path / "inbox")
            delete_last_commit(tmp_path)
        return result

    return run


def make_log_line(line_no, user_id, shown_at, impressions, history=None, split="train"):
    return line_no, split, None, user_id, shown_at, history, impressions


def make_news_line(line_no, news_id, title):
    return line_no, "train", news_id, None, None, title, None, None, None, None


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0])
def test_deduplicates_requests_within_and_across_batches(
    spark, feed, awkward_dir, tmp_path, broadcast_bytes
):
    model = registry.load(Dataset(spark, awkward_dir), "attention")
    job = ScoreRequestsOnce(spark, tmp_path, model)
    valid = (1, None, [5, 6], [[7, 0]])
    empty = (2, None, [], [[7]])
    score = brute_force.score_request(
        brute_force.tensors(awkward_dir, "attention", 2), *valid[2:]
    )
    with settings(spark, {BROADCAST_LIMIT_KEY: broadcast_bytes}):
        responses_df = feed(job, [valid, valid], [empty, valid])
    assert_rows(responses_df, [(1, None, "ok", score), (2, None, "empty", None)])


def test_service_responds_to_every_request_including_duplicates(
    spark, awkward_dir, tmp_path
):
    [model_file] = read_table_records(awkward_dir, "model_files")
    (tmp_path / "model.onnx").write_bytes(model_file["file_bytes"])
    valid = (1, None, [5, 6], [[7, 0]])
    inbox = str(tmp_path / "inbox")
    for batch in ([valid, (2, None, None, None)], [valid]):
        create_local_df(spark, batch, TABLE_SCHEMAS["score_requests"]).write.parquet(
            inbox, "append"
        )
        responses_df = streams.serve_request_stream(
            spark, tmp_path / "model.onnx", inbox, tmp_path, vocab_size=16_000
        )
        delete_last_commit(tmp_path)
    score = brute_force.score_request(
        brute_force.tensors(awkward_dir, "attention", 2), *valid[2:]
    )
    assert_rows(
        responses_df, [(1, "ok", score), (1, "ok", score), (2, "missing", None)], 1e-6
    )


def test_catalogue_upsert_counts_late_rows_but_keeps_latest_version(
    spark, feed, tmp_path
):
    early_rows = [
        make_news_line(5, "N1", "New  Title"),
        make_news_line(2, "N2", "old"),
        make_news_line(3, None, "x"),
    ]
    late_rows = [make_news_line(1, "N1", "older"), make_news_line(9, "N2", None)]
    assert_rows(
        feed(UpsertCatalogue(spark, tmp_path), early_rows, late_rows),
        [
            ("train", "N1", 5, "New  Title", ["new", "title"], 2),
            ("train", "N2", 9, None, [], 2),
        ],
    )


def test_late_clicks_are_ordered_by_event_time(spark, feed, tmp_path):
    early_rows = [
        make_log_line(1, "U1", "3/1/2024 1:00:00 PM", "A-1 B-0"),
        make_log_line(2, "U1", "3/3/2024 1:00:00 PM", "C-1"),
    ]
    late_rows = [
        make_log_line(3, "U1", "3/2/2024 1:00:00 PM", "D-1 D-1"),
        make_log_line(4, "U2", "never", "E-1"),
    ]
    histories_df = feed(
        UpsertClickHistories(spark, tmp_path, slots=3), early_rows, late_rows
    )
    assert_rows(histories_df, [("U1", ["D", "D", "C"], 4, datetime(2024, 3, 3, 13))])


def test_history_upsert_isolates_users_in_bucket_and_writes_only_active_users(
    spark, feed, tmp_path
):
    earlier_ts = "3/1/2024 1:00:00 PM"
    later_ts = "3/2/2024 1:00:00 PM"
    early_rows = [
        make_log_line(1, "U1", later_ts, "A-1 B-1 C-1"),
        make_log_line(2, "u1", later_ts, "D-1"),
    ]
    late_rows = [
        make_log_line(3, "U1", earlier_ts, "E-1"),
        make_log_line(4, "U0", earlier_ts, "F-1 G-0"),
    ]
    histories_df = feed(
        UpsertClickHistories(spark, tmp_path, slots=2, buckets=1), early_rows, late_rows
    )
    expected = [("U0", ["F"], 1), ("U1", ["B", "C"], 4), ("u1", ["D"], 1)]
    assert_rows(histories_df.drop("last_click_at"), expected)
    written_df = spark.read.parquet(str(tmp_path / "histories" / "00000001"))
    assert_rows(written_df.select("user_id"), [("U0",), ("U1",)])
    with pytest.raises(ValueError, match="has 1 buckets"):
        UpsertClickHistories(spark, tmp_path, slots=2, buckets=2).start(
            tmp_path / "histories"
        )


def test_late_rows_are_counted_in_their_event_time_hour(
    spark, feed, awkward_dir, tmp_path
):
    model = registry.load(Dataset(spark, awkward_dir), "two_tower")
    job = MonitorHourlyQuality(spark, tmp_path, model.scorer())
    invalid_ts_row = make_log_line(2, "U1", "3/1/2024 13:00:00 PM", "N1-1")
    early_rows = [
        make_log_line(1, "U1", "3/1/2024 1:10:00 AM", "N1-1 N77-0 N2-2"),
        invalid_ts_row,
    ]
    hourly_df = feed(
        job, early_rows, [make_log_line(3, "U1", "3/1/2024 1:59:59 AM", "N1-0")]
    )
    assert_rows(
        hourly_df.drop("mean_prob", "log_loss"), [(datetime(2024, 3, 1, 1), 3, 1, 2)]
    )
    assert rows(job.set_aside()) == [invalid_ts_row]


def test_duplicate_metric_entries_are_counted_once(spark, feed, tmp_path):
    early_rows = [
        (5, "a", "batch_loss", 1, 0.4, None),
        (6, "a", "train_loss", 0, 0.5, None),
    ]
    late_rows = [
        *early_rows,
        (1, "a", "batch_loss", 0, 0.9, None),
        (7, "a", "train_loss", 0, 0.5, None),
    ]
    assert_rows(
        feed(MonitorRunProgress(spark, tmp_path), early_rows, late_rows),
        [("a", 4, 1, 0.4, None, None)],
    )


def test_run_progress_recovers_from_partial_write_without_state_store(spark, tmp_path):
    initial_rows = [
        (1, "a", "train_loss", 0, 0.5, None),
        (2, "b", "val_auc", 0, 0.7, None),
    ]
    new_rows = [
        (3, "a", "train_loss", 1, 0.4, None),
        (4, "a", "batch_loss", 9, 0.3, None),
    ]
    job = MonitorRunProgress(spark, tmp_path)
    for batch in (initial_rows, initial_rows + new_rows * 500):
        batch_df = create_local_df(spark, batch, TABLE_SCHEMAS["run_metrics"]).coalesce(
            2
        )
        batch_df.write.parquet(str(tmp_path / "inbox"), "append")
        job.run(tmp_path / "inbox")
    delete_last_commit(tmp_path)
    (tmp_path / "runs" / "00000001" / "_increment.json").unlink()
    expected = [("a", 3, 2, 0.3, None, None), ("b", 1, 0, None, 0.7, None)]
    assert_rows(job.run(tmp_path / "inbox"), expected)
    changed_df = spark.read.parquet(str(tmp_path / "runs" / "00000001"))
    assert rows(changed_df.select("run_id")) == [("a",)]
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_streamed_samples_are_padded_to_full_shape_on_read(spark, feed, tmp_path):
    news_df = create_local_df(
        spark,
        [make_news_line(1, "N1", "a b"), make_news_line(2, "N2", "b")],
        TABLE_SCHEMAS["news"],
    )
    job = AppendSamples(spark, tmp_path, news_df, shape=SampleShape(2, 2))
    late_rows = [
        make_log_line(2, None, None, "N2-0 N9-1"),
        make_log_line(3, None, None, "N2-0", split="dev"),
    ]
    feed(job, [make_log_line(1, None, None, "N1-1", history="N9 N2")], late_rows)
    assert_rows(
        job.stored().dense().drop("split"),
        [(1, 0, 1, [1, 2], [[2, 0], [0, 0]]), (2, 0, 0, [2, 0], [[0, 0], [0, 0]])],
    )


def test_log_files_are_ingested_exactly_once(spark, tmp_path):
    for split, text in {"train": "1\tU1\t\ta  b\r\n \t\n", "dev": '2\t"U2\n'}.items():
        (tmp_path / "inbox" / split).mkdir(parents=True)
        (tmp_path / "inbox" / split / "behaviors.tsv").write_bytes(text.encode())
        ingested_df = streams.stream_ingest_behaviors(
            spark, tmp_path / "inbox", tmp_path
        )
        delete_last_commit(tmp_path)
    expected = [
        ("train", "1", "U1", None, ["a", "", "b"], None),
        ("dev", "2", '"U2', *[None] * 3),
    ]
    assert_rows(ingested_df, expected)


def test_batch_jobs_read_streamed_log_in_arrival_order(spark, tmp_path):
    (tmp_path / "inbox" / "train").mkdir(parents=True)
    for filename, impressions in {"b": ["N1-1 N2-0", "N3-0"], "a": ["N4-1"]}.items():
        lines = (f"1\tU1\t\t\t{impression}\n" for impression in impressions)
        (tmp_path / "inbox" / "train" / filename).write_text("".join(lines))
        streams.stream_ingest_behaviors(spark, tmp_path / "inbox", tmp_path / "data")
    shown_items_df = preparation.parse_shown_items(spark, tmp_path / "data").select(
        "line_no", "item_id"
    )
    assert_rows(shown_items_df, [(0, "N1"), (0, "N2"), (1, "N3"), (2, "N4")])


def test_micro_batch_does_not_read_or_rewrite_stored_histories(spark, tmp_path):
    def process_batch(*lines):
        create_local_df(spark, lines, TABLE_SCHEMAS["behaviors"]).write.parquet(
            str(tmp_path / "in"), "append"
        )
        UpsertClickHistories(spark, tmp_path).start(tmp_path / "in").awaitTermination()

    noon = "3/1/2024 12:00:00 PM"
    process_batch(
        make_log_line(1, "U1", noon, "A-1"), make_log_line(2, "U2", noon, "B-1")
    )
    for parquet_file in (tmp_path / "histories").rglob("*.parquet"):
        parquet_file.write_text("corrupted on purpose")
    process_batch(make_log_line(3, "U1", noon, "C-1"))
    written_df = spark.read.parquet(str(tmp_path / "histories" / "00000001"))
    assert_rows(
        written_df.select("user_id", "recent_ids", "click_count"),
        [("U1", ["A", "C"], 2)],
    )

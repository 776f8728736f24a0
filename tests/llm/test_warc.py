"""WARC archives round-trip and are valid gzip, and corruption is reported per record."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import AnalysisException

from clickrank.llm import jobs, jobs_sql, warc
from clickrank.llm.warc_format import format_digest, build_gzip_member, read_records
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_matches_sql, assert_rows, read_table_records, rows
from tests.llm.corpora import add_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read_all_records(content):
    return list(read_records(io.BytesIO(content), len(content)))


def test_archive_pages_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, corpus_dir), corpus_dir, jobs_sql.PAGE_RECORDS
    )


def test_payloads_round_trip_loaded_or_streamed_with_one_gzip_member_per_record(
    spark, tmp_path
):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    input_rows = [
        (1, "a://x", edge_case_html),
        (2, "a://y\r\nz", edge_case_html),
        (2, None, edge_case_html),
        (None, "", edge_case_html),
    ]
    input_rows += [(3, "a://s", "ab"), (4, "a://s", "ab"), (5, "a://n", None)]
    output_dir = tmp_path / "my archives"
    pages = add_clashing_columns(create_local_df(spark, input_rows, PAGES_SCHEMA))
    warc.write_archives(pages, str(output_dir), min_revisit_bytes=3)
    expected = [
        (1, "a://x", 2, None),
        (2, "a://y%0D%0Az", None, edge_case_html.encode()),
        (2, "about:blank", None, edge_case_html.encode()),
        (None, "", 2, None),
        (3, "a://s", None, b"ab"),
        (4, "a://s", None, b"ab"),
        (5, "a://n", None, b""),
    ]
    for whole_file_bytes in (0, warc.WHOLE_FILE_BYTES):
        records_df = warc.read_archives(
            spark, str(output_dir), whole_file_bytes=whole_file_bytes
        )
        page_id = warc.parse_page_id("record_id")
        referenced_id = warc.parse_page_id("refers_to")
        assert_rows(
            records_df.filter("status = 'ok'").select(
                page_id, "url", referenced_id, "payload"
            ),
            expected,
        )
    for archive, offset, length in rows(
        records_df.select("archive", "offset", "length")
    ):
        content = (output_dir / archive.rpartition("/")[2]).read_bytes()
        record = gzip.decompress(content[offset : offset + length])
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(
            b"\r\n\r\n"
        )
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages, str(output_dir))


def test_archives_roll_over_by_size_and_may_end_with_an_oversized_page(spark, tmp_path):
    sizes = [2**20, 2**20 + 1, 2**24]
    pages = create_local_df(
        spark, [(size,) for size in sizes], "page_id long"
    ).coalesce(1)
    pages = pages.selectExpr(
        "page_id", "'a://b' AS url", "repeat('x', int(page_id)) AS html"
    )
    warc.write_archives(pages, str(tmp_path / "out"), archive_bytes=1)
    records_df = warc.read_archives(spark, str(tmp_path / "out"), payloads=False)
    expected = [("ok", "metadata", 0), *(("ok", "response", size) for size in sizes)]
    assert_rows(records_df.select("status", "record_type", "payload_bytes"), expected)
    assert len(list(tmp_path.glob("out/*.warc.gz"))) == 3


def test_archive_pages_matches_brute_force_payload_comparison(spark, odd_dir):
    pages = {
        row["page_id"]: (row["html"] or "").encode()
        for row in read_table_records(odd_dir, "pages")
    }
    expected = []
    for page_id, payload in pages.items():
        canonical_id = max(other_id for other_id in pages if pages[other_id] == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_rows(jobs.archive_pages(spark, odd_dir), expected)


@pytest.mark.parametrize("in_tasks", [True, False])
def test_interrupted_write_is_rejected_on_read_and_can_be_retried(
    spark, tmp_path, monkeypatch, in_tasks
):
    def fail_write(*args):
        raise OSError("stopped")

    monkeypatch.setattr(warc, "_tasks_reach", lambda folder: in_tasks)
    pages = create_local_df(spark, [(1, "", "a"), (2, "", "b")], PAGES_SCHEMA)
    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(warc.folders, "create_record", fail_write)
        warc.write_archives(pages, output_dir)
    with pytest.raises(warc.IncompleteArchivesError, match="not finished"):
        warc.read_archives(spark, output_dir)

    orphaned_files = set(tmp_path.glob("out/*.warc.gz"))
    warc.write_archives(pages, output_dir)
    assert_rows(
        warc.read_archives(spark, output_dir).select("payload"), [(b"a",), (b"b",)]
    )
    min(set(tmp_path.glob("out/*.warc.gz")) - orphaned_files).unlink()
    with pytest.raises(warc.IncompleteArchivesError, match="should have"):
        warc.read_archives(spark, output_dir)


def test_reader_reports_corruption_and_resumes_at_next_record():
    block = random.Random(0).randbytes(50_000)
    valid_member = build_gzip_member({"WARC-Type": "resource"}, block)
    raw_record = gzip.decompress(valid_member)
    # These gzip members are intentionally corrupted.
    cases = [
        (gzip.compress(raw_record.replace(block, block[::-1])), "bad_digest"),
        (
            build_gzip_member({"WARC-Payload-Digest": format_digest(b"other")}, block),
            "bad_digest",
        ),
        (
            gzip.compress(raw_record.replace(b"Length: 50000", b"Length: 49999")),
            "bad_framing",
        ),
        (
            gzip.compress(raw_record.replace(b"Length: 50000", b"Length: 50001")),
            "bad_framing",
        ),
        (gzip.compress(raw_record + raw_record), "bad_framing"),
        (valid_member[:-6] + bytes(6), "bad_gzip"),
        (b"junk \x1f\x8b\x08 junk", "bad_gzip"),
    ]
    content = (
        b"".join(corrupt_member + valid_member for corrupt_member, _ in cases)
        + valid_member[:-100]
    )
    records = read_all_records(content)
    statuses = [status for _, error_status in cases for status in (error_status, "ok")]
    assert [record.status for record in records] == [*statuses, "truncated"]
    assert sum(record.length for record in records) == len(content)
    assert all(record.payload == block for record in records if record.status == "ok")


def test_record_framing_near_read_buffer_boundaries():
    rng = random.Random(1)
    blocks = [rng.randbytes(size) for size in [*range(1100), *range(7900, 8300)]]
    records = read_all_records(
        b"".join(build_gzip_member({}, block) for block in blocks)
    )
    assert [record.payload for record in records] == blocks

"""Test stored tables for idempotent writes, recovery from failed writes and lossless round trips."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, raise_error

from clickrank.jobs import (
    conversion,
    deliveries,
    evaluation,
    preparation,
    vectors,
)
from clickrank.models import registry
from clickrank.models.tensors import UnknownModelError
from clickrank.operators.impressions import explode_impressions
from clickrank.plans.frames import create_local_df
from clickrank.shape import SampleShape
from clickrank.sources.daily_items import DailyItems
from clickrank.sources.dataset import Dataset
from clickrank.sources.increments import AppendTable, UpsertTable
from clickrank.sources.sample_store import NoSamplesError, SampleStore
from clickrank.sources.text_files import get_download_path, read_lines
from tests.helpers import (
    assert_rows,
    get_file_mtimes,
    read_table_records,
    rows,
    settings,
)

# A synthetic download, small enough to compute the expected results by hand.
TITLES = {
    "N1": "Spark runs FAST",
    "N2": "fast  cars and fast trains",
    "N10": '"Été, spark!',
    "N3": "",
}
LOG = [
    "1\tU2\t\tN99 N2 N1 N10\tN10-1 N1-0 N99-0",
    "2\tU10\t\t\tN2-0 N1 N1-x",
    "3\tU1\t\tN3 N10\tN3-0",
]


def write_download(folder, split="train", titles=TITLES, log=LOG):
    news = [f"{id_}\t\t\t{title}\t\t\t\t" for id_, title in titles.items()]
    for name, lines in {"news.tsv": news, "behaviors.tsv": log}.items():
        path = Path(get_download_path(folder, "large", split, name))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(lines).encode())


@pytest.fixture
def convert(spark, tmp_path):
    """Return a function that writes and converts one split, always into the same data directory."""

    def convert_split(split="train", **content):
        write_download(tmp_path / "raw", split, **content)
        conversion.convert_dataset(
            spark, tmp_path / "raw", tmp_path / "data", "large", [split]
        )
        return Dataset(spark, tmp_path / "data")

    return convert_split


def test_line_numbers_follow_read_order_across_files_and_partitions(spark, tmp_path):
    lines = [f"{i}{'x' * (i % 50)}" for i in range(900)]
    for name, file_lines in {
        "a 1": lines[:10],
        "b": lines[10:700],
        "c": lines[700:],
    }.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(spark, small_partition_conf):
        numbered = dict(rows(read_lines(spark, str(tmp_path))))
    assert [numbered[line_no] for line_no in sorted(numbered)] == lines


def test_line_order_is_preserved_when_small_file_precedes_large_file(spark, tmp_path):
    (tmp_path / "a").write_text("first\n")
    with open(tmp_path / "b", "wb") as large_file:
        for megabyte in range(1, 301):
            large_file.seek(megabyte * 2**20 - 1)
            large_file.write(b"\n")
    (tmp_path / "c").write_text("last")
    lines_df = read_lines(spark, str(tmp_path)).withColumn(
        "start", left("raw_line", lit(5))
    )
    numbered = dict(rows(lines_df.select("line_no", "start")))
    assert (len(numbered), numbered[min(numbered)], numbered[max(numbered)]) == (
        302,
        "first",
        "last",
    )


def test_same_day_deliveries_accumulate_and_replays_are_deduplicated(
    spark, convert, tmp_path
):
    first, second = (
        f"1\tU1\t3/1/2024 1:00:00 PM\t\t{s}" for s in ("A-1 B-0", "A-0 C-0 D-1")
    )
    for line in (first, second, first):
        totals_df = deliveries.append_daily_interactions(
            spark, convert(log=[line]).root, tmp_path / "t"
        )
    assert_rows(totals_df, [("train", "2024-03-01", 2, 5, 2)])


def test_rejects_existing_line_number_with_conflicting_content(
    spark, awkward_dir, tmp_path
):
    log_df = Dataset(spark, awkward_dir).behaviors()
    table = DailyItems(spark, tmp_path / "days")
    table.add(log_df)
    with pytest.raises(Exception, match="stored with other content"):
        table.add(log_df.withColumn("impressions", lit("N1-1 N404-0")))


def test_refreshed_samples_reflect_updated_titles_new_articles_and_new_lines(
    spark, convert, tmp_path
):
    def ingest_delivery(name, **content):
        write_download(tmp_path / name, **content)
        delivery_dir = get_download_path(tmp_path / name, "large", "train", "")
        return deliveries.refresh_training_set(spark, dataset.root, delivery_dir)

    old_log = ["1\tU\t\tN9\tN1-1 N9-0", "2\tU\t\t\tN8-1", "3\tU\t\tN7\tN1-0 N2-1"]
    dataset = convert(titles={"N1": "a b", "N2": "c"}, log=old_log)
    first_delivery = {
        "titles": {"N2": "d a", "N7": ""},
        "log": ["4\tU\t\tN2\u00a0N1\tN1-1"] * 2,
    }
    ingest_delivery("one", **first_delivery)
    log_files = set(Path(dataset.path("behaviors", "train")).glob("*.parquet"))
    second_delivery = {"titles": {"N9": "e"}, "log": ["5\tU\t\t\tN9-1"]}
    ingest_delivery("two", **second_delivery)
    # Simulate the second delivery failing before its log lines were written.
    for new_file in (
        set(Path(dataset.path("behaviors", "train")).glob("*.parquet")) - log_files
    ):
        new_file.unlink()
    ingest_delivery("two", **second_delivery)
    refreshed_df = ingest_delivery("one again", **first_delivery).withColumn(
        "cand", F.slice("cand", 1, 2)
    )
    assert sorted(rows(refreshed_df)) == [
        (0, 0, 1, [1, 2], 1, 5, "changed"),
        (0, 1, 0, [5, 0], 1, 5, "added"),
        (2, 0, 0, [1, 2], 1, 0, "unchanged"),
        (2, 1, 1, [4, 1], 1, 0, "changed"),
        (3, 0, 1, [1, 2], 2, 16, "added"),
        (4, 0, 1, [1, 2], 2, 16, "added"),
        (5, 0, 1, [5, 0], 0, 0, "added"),
    ]
    stored = SampleStore(spark, tmp_path / "data" / "samples").get(dataset, "train")
    assert (stored.rebuilt, stored.count, stored.vocabulary.size) == (False, 7, 6)


def test_refresh_recomputes_vectors_when_model_version_changes(
    spark, awkward_dir, tmp_path
):
    vectors.refresh_article_vectors(spark, awkward_dir, tmp_path, version=1)
    expected = rows(vectors.refresh_article_vectors(spark, awkward_dir, version=2))
    for recomputed in (True, False):
        refreshed_df = vectors.refresh_article_vectors(
            spark, awkward_dir, tmp_path, version=2
        )
        assert_rows(
            refreshed_df,
            [(split, id_, recomputed, vec) for split, id_, _, vec in expected],
        )


def test_appends_are_compacted_in_tiers(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint", compact_after=2)
    for i in range(13):
        table.add(spark.range(i, i + 1, numPartitions=1))
    assert sorted(rows(table.read())) == [(i,) for i in range(13)]
    assert {int(Path(file).parent.name) for file in table.read().inputFiles()} == {
        8,
        11,
        12,
    }


def test_stored_samples_are_reused_without_reading_source_or_writing(
    spark, convert, tmp_path
):
    dataset = convert()
    store = SampleStore(spark, tmp_path / "store")
    built = store.get(dataset, "train")
    assert store.get(dataset, "train", SampleShape(2, 1)).vocabulary.size == 7
    mtimes = get_file_mtimes(store.root)
    reused = store.get(Dataset(spark, tmp_path / "nowhere"), "train")
    assert (built.rebuilt, reused.rebuilt, reused.count, reused.vocabulary.size) == (
        True,
        False,
        4,
        9,
    )
    assert get_file_mtimes(store.root) == mtimes


def test_failed_rebuild_reports_split_and_invalidates_its_samples(
    spark, convert, tmp_path
):
    store = SampleStore(spark, tmp_path / "store")
    store.get(convert(), "train")
    with pytest.raises(NoSamplesError, match="train"):
        store.get(convert(titles={"N5": "unrelated"}), "train", force=True)
    samples = store.get(convert(), "train")
    assert (samples.rebuilt, samples.vocabulary.size) == (True, 9)


def test_saved_dictionaries_are_used_without_train_split(
    spark, convert, awkward_dir, tmp_path
):
    preparation.build_interactions(spark, awkward_dir, tmp_path)
    saved = read_table_records(tmp_path, "id_dictionaries")
    indices = {(row["kind"], row["entry"]): row["idx"] for row in saved}
    encoded_df = preparation.encode_with_saved_dictionaries(
        spark, convert("dev").root, tmp_path
    )
    first_row = encoded_df.orderBy("line_no", "pos").first()
    assert (first_row.user_idx, first_row.item_idx) == (
        indices["user", "U2"],
        indices["item", "N10"],
    )
    reasons = {row["reason"] for row in read_table_records(tmp_path, "rejected_items")}
    assert reasons == {"no_label", "extra_hyphen", "bad_label"}


def test_extend_dictionaries_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = rows(preparation.extend_dictionaries(spark, awkward_dir, tmp_path))
    assert_rows(
        preparation.extend_dictionaries(spark, awkward_dir, tmp_path), first_run
    )


def test_upsert_catalogue_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = rows(deliveries.upsert_catalogue(spark, awkward_dir, tmp_path))
    second_run_df = deliveries.upsert_catalogue(spark, awkward_dir, tmp_path)
    assert_rows(second_run_df, [(*article, "unchanged") for *article, _ in first_run])


def test_every_delivered_line_is_either_converted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        deliveries.convert_checked_delivery(spark, awkward_dir, tmp_path)
    output = Dataset(spark, tmp_path)
    delivered = {
        row["line_no"]: row["raw_line"]
        for row in read_table_records(awkward_dir, "delivery_lines")
    }
    quarantined = {
        row["line_no"]: row["raw_line"]
        for row in read_table_records(tmp_path, "quarantine")
    }
    converted = [
        row.line_no for row in output.news().collect() + output.behaviors().collect()
    ]
    assert quarantined.items() <= delivered.items()
    assert len(set(converted)) == len(converted) == len(delivered) - len(quarantined)


def test_replacing_split_does_not_modify_other_splits(spark, convert, awkward_dir):
    dataset = convert("train")
    convert("dev")
    train_mtimes = get_file_mtimes(Path(dataset.root) / "train")
    deliveries.replace_stored_split(spark, awkward_dir, dataset.root, "dev")
    assert get_file_mtimes(Path(dataset.root) / "train") == train_mtimes
    assert ("N3",) not in rows(dataset.news("dev").select("id"))


def test_interrupted_daily_delivery_resumes_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    log_df = Dataset(spark, awkward_dir).behaviors()
    table = DailyItems(spark, tmp_path / "days")
    table.add(log_df)
    for file in sorted(Path(table.path).rglob("*.parquet"))[::2]:
        file.unlink()
    mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(table.path).items()
        if path.suffix == ".parquet"
    }
    for _ in range(2):
        deliveries.append_daily_interactions(spark, awkward_dir, table.path)
    table.add(log_df.limit(0))
    assert mtimes.items() <= get_file_mtimes(table.path).items()
    expected_df = explode_impressions(log_df, "line_no")
    assert_rows(table.read().select(*expected_df.columns), rows(expected_df))


def test_upserts_survive_compaction_replays_and_failed_writes(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(spark, tmp_path, schema, ["key"], compact_after=2)
    for changes in ([(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]):
        table.add(create_local_df(spark, changes, schema))
    table.add(create_local_df(spark, [(3, "replayed")], schema), number=3)
    with pytest.raises(Exception, match="stopped"):
        table.add(
            table.read().withColumn("value", raise_error("stopped").cast("string"))
        )
    assert_rows(table.read(), [(1, "d", 3), (2, None, 1), (3, "c", 2)])
    assert table.add(create_local_df(spark, [(4, "e")], schema)) == 4


def test_registry_isolates_versions_and_hides_incomplete_saves(
    spark, awkward_dir, tmp_path
):
    model_registry = registry.ModelRegistry(spark, tmp_path)
    model = registry.load(Dataset(spark, awkward_dir), "Two_Tower")
    assert model_registry.save(model, "Clicks") == 1
    mtimes = get_file_mtimes(tmp_path)
    failing_model = model.with_parameters(
        model.parameters().filter(raise_error("stopped").isNull())
    )
    with pytest.raises(Exception, match="stopped"):
        model_registry.save(failing_model, "clicks")
    with pytest.raises(FileExistsError):
        model_registry.save(model, "clicks", 1)
    for name, version in [("clicks", 2), ("other", 1)]:
        with pytest.raises(UnknownModelError):
            model_registry.load(name, version)
    assert model_registry.listing() == [("clicks", 1)]
    assert model_registry.card("clicks", 1)["rows"] == {
        "weights": 131,
        "id_vectors": 13,
    }
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_rows(
        model_registry.load("CLICKS", 1).parameters(),
        rows(model.parameters()),
        tolerance=0,
    )


def test_release_that_fails_validation_is_not_registered(spark, awkward_dir, tmp_path):
    def fail_validation(model):
        raise ArithmeticError

    model_registry = registry.ModelRegistry(spark, tmp_path)
    original = registry.load(Dataset(spark, awkward_dir), "attention")
    with pytest.raises(ArithmeticError):
        model_registry.save_quantized(original, "small", 1, fail_validation)
    assert model_registry.listing() == []


def test_calibration_is_saved_with_model_version(spark, awkward_dir, tmp_path):
    model_registry = registry.ModelRegistry(spark, tmp_path)
    model_registry.save(registry.load(Dataset(spark, awkward_dir), "attention"))
    [fit] = evaluation.calibrate_scores(
        spark, awkward_dir, registry_dir=tmp_path
    ).collect()
    saved = model_registry.attachment("attention", 1, "calibration")
    assert (saved["slope"], saved["intercept"]) == (fit.slope, fit.intercept)

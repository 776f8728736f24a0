"""Test that readers see complete generations and model versions despite concurrent writes."""

from functools import partial
from threading import Barrier

import pytest
from pyspark.sql.functions import raise_error, transform

from clickrank.jobs import deliveries, generations, preparation
from clickrank.models import registry
from clickrank.plans.frames import create_local_df, run_concurrently
from clickrank.sources import folders
from clickrank.sources import generations as stores
from clickrank.sources.dataset import Dataset
from clickrank.sources.generations import GenerationStore, UnknownGenerationError
from clickrank.sources.schemas import FILE_FIELDS, TABLE_SCHEMAS
from clickrank.sources.text_files import split_id_lists
from tests.helpers import assert_rows, get_file_mtimes, rows


def marked(spark, mark, split, table):
    """Return a single-row DataFrame with every file field set to `mark`."""
    return create_local_df(
        spark, [(1, split, *[mark] * len(FILE_FIELDS[table]))], TABLE_SCHEMAS[table]
    )


def publish_marked_splits(spark, root, mark, *splits):
    Dataset(spark, root).publish_splits(splits, partial(marked, spark, mark))


def read_markers(dataset):
    markers_df = (
        dataset.news()
        .select("split", "id")
        .union(dataset.behaviors().select("split", "user_id"))
    )
    return sorted(set(rows(markers_df)))


def test_generation_preserves_all_fields_and_works_as_data_dir(
    spark, awkward_dir, tmp_path
):
    generations.publish_dataset(spark, awkward_dir, tmp_path)
    source = Dataset(spark, awkward_dir)
    published = Dataset(spark, tmp_path)
    for table, fields in FILE_FIELDS.items():
        expected, actual = (
            rows(df.orderBy("split", "line_no").select("split", *fields))
            for df in (split_id_lists(source.lines(table)), published.lines(table))
        )
        assert actual == expected
    vocabulary = rows(preparation.fit_vocabulary(spark, awkward_dir))
    assert_rows(preparation.fit_vocabulary(spark, tmp_path), vocabulary)

    first_summary = rows(generations.describe_generation(spark, tmp_path))
    mtimes = get_file_mtimes(tmp_path)
    replaced = rows(
        deliveries.replace_stored_split(spark, awkward_dir, tmp_path, "dev")
    )
    second_summary_df = generations.describe_generation(spark, tmp_path)
    assert_rows(
        second_summary_df, [(*row[:2], 2, [1, 2], *row[2:]) for row in replaced]
    )
    rollback_df = generations.roll_back_dataset(spark, tmp_path)
    assert_rows(rollback_df, [(*row[:3], [1, 2], *row[4:]) for row in first_summary])
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()


@pytest.mark.parametrize("stop", ["in a table", "before the pointer"])
def test_failed_replacement_leaves_old_tables_readable(
    spark, tmp_path, monkeypatch, stop
):
    def build_table(split, table):
        df = marked(spark, "new", split, table).repartition(1)
        if stop == "in a table" and table == "behaviors":
            return df.withColumn("user_id", raise_error("stopped").cast("string"))
        return df

    def fail_create(*args):
        raise OSError("stopped")

    publish_marked_splits(spark, tmp_path, "old", "train")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(folders, "create_once", fail_create)
        Dataset(spark, tmp_path).replace_splits(["train"], build_table)
    assert read_markers(Dataset(spark, tmp_path)) == [("train", "old")]
    assert set(GenerationStore(spark, tmp_path).expire().values()) == {True}
    assert len(list(tmp_path.glob("tables/*/*/*.parquet"))) == 2
    publish_marked_splits(spark, tmp_path, "new", "train")
    assert GenerationStore(spark, tmp_path).pointer().current == 2


def test_expiry_preserves_tables_shared_with_retained_generations(spark, tmp_path):
    store = GenerationStore(spark, tmp_path)
    publish_marked_splits(spark, tmp_path, "a", "train", "dev")
    snapshot_reader = Dataset(spark, tmp_path)
    snapshot_reader.news()
    for mark in "bcd":
        publish_marked_splits(spark, tmp_path, mark, "dev")
    assert read_markers(snapshot_reader) == [("dev", "a"), ("train", "a")]
    assert store.roll_back(2) == 2
    assert len(store.expire(keep=1)) == 4 and sorted(store.pointer().tables) == [2, 4]
    assert read_markers(Dataset(spark, tmp_path)) == [("dev", "b"), ("train", "a")]
    assert read_markers(Dataset(spark, tmp_path, generation=4)) == [
        ("dev", "d"),
        ("train", "a"),
    ]
    for invalid_call in (
        partial(store.roll_back, 3),
        store.roll_back,
        Dataset(spark, tmp_path, 1).news,
    ):
        with pytest.raises(UnknownGenerationError):
            invalid_call()
    store.expire()
    publish_marked_splits(spark, tmp_path, "e", "dev")
    assert sorted(store.pointer().tables) == [2, 5]
    with pytest.raises(PermissionError):
        Dataset(spark, tmp_path).write_split(
            "news", "dev", marked(spark, "f", "dev", "news")
        )


def test_expiry_lists_but_does_not_delete_dirs_from_another_process(
    spark, tmp_path, monkeypatch
):
    publish_marked_splits(spark, tmp_path, "a", "train")
    old_paths = GenerationStore(spark, tmp_path).paths().values()
    mtimes = get_file_mtimes(tmp_path)
    monkeypatch.setattr(stores, "_closed_drafts", [])
    publish_marked_splits(spark, tmp_path, "b", "train")
    assert_rows(
        generations.expire_generations(spark, tmp_path),
        [(path, False) for path in old_paths],
    )
    assert mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_in_progress_publish_survives_concurrent_publish_and_expiry(spark, tmp_path):
    store = GenerationStore(spark, tmp_path)
    publish_marked_splits(spark, tmp_path, "a", "train", "dev")
    with store.publication() as draft:
        for table in FILE_FIELDS:
            draft.write("dev", table, marked(spark, "slow", "dev", table))
        publish_marked_splits(spark, tmp_path, "quick", "train")
        store.expire()
    assert read_markers(Dataset(spark, tmp_path, generation=3)) == [
        ("dev", "slow"),
        ("train", "quick"),
    ]


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    barrier = Barrier(8)
    path = tmp_path / "new folder" / "record.json"

    def try_create(writer_id):
        barrier.wait()
        return folders.create_record(spark, str(path), {"writer": writer_id})

    created = run_concurrently(
        spark, *(partial(try_create, writer_id) for writer_id in range(8))
    )
    assert sum(created) == 1 and folders.read_json_record(spark, path) == {
        "writer": created.index(True)
    }
    assert list(path.parent.iterdir()) == [path]


def test_concurrent_saves_get_distinct_intact_versions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model_registry = registry.ModelRegistry(spark, tmp_path)
    barrier = Barrier(3)
    original_create = folders.create_once
    model = registry.load(Dataset(spark, awkward_dir), "two_tower")

    def create_after_barrier(spark, path, content):
        if path.endswith(("/1/card.json", "/9/card.json")):
            barrier.wait(timeout=120)
        return original_create(spark, path, content)

    def scale_model(factor):
        vec = transform("vec", lambda value: (value * factor).cast("float"))
        return model.with_parameters(model.parameters().withColumn("vec", vec))

    monkeypatch.setattr(folders, "create_once", create_after_barrier)
    variants = [scale_model(factor) for factor in (1, 2, 4)]
    versions = run_concurrently(
        spark, *(partial(model_registry.save, variant) for variant in variants)
    )
    assert sorted(versions) == [1, 2, 3]
    for variant, version in zip(variants, versions):
        saved = model_registry.load("two_tower", version)
        assert_rows(saved.parameters(), rows(variant.parameters()), tolerance=0)
    run_concurrently(
        spark,
        *(
            partial(model_registry.adopt, variant, "two_tower", 9)
            for variant in variants
        )
    )
    adopted = sorted(rows(model_registry.load("two_tower", 9).parameters()))
    assert adopted in [sorted(rows(variant.parameters())) for variant in variants]

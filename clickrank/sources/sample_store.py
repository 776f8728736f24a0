"""Persisted training samples, built on first access and updated incrementally from deliveries."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from clickrank.operators import samples
from clickrank.operators.dictionaries import fit_vocabulary
from clickrank.operators.impressions import ImpressionFilter
from clickrank.plans.frames import run_concurrently
from clickrank.shape import SampleShape
from clickrank.sources import appends, folders
from clickrank.sources.dataset import Dataset
from clickrank.sources.revisions import Revisions

_MANIFEST_FILE = "manifest.json"
_VOCABULARY_FILE = "vocabulary.json"


class NoSamplesError(ValueError):
    """Raised when a split that is required to produce samples produces none."""

    def __init__(self, split: str) -> None:
        super().__init__(
            f"split {split!r} gives no samples; check that its log and catalogue use the same ids"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A persisted token table, the ``split`` it was fitted on, and its ``size`` with padding."""

    table: DataFrame
    split: str
    size: int
    fingerprint: int


@dataclass(frozen=True)
class SampleSet(samples.Samples):
    """A split's persisted samples and their ``count``. ``rebuilt`` is true if freshly built."""

    vocabulary: Vocabulary
    count: int
    rebuilt: bool


class SampleStore:
    """Stores one sample set per split, shape and vocabulary, each in its own directory.

    The manifest is cleared before a build and written after it, so an interrupted build is
    treated as missing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)

    def get(
        self,
        dataset: Dataset,
        split: str,
        shape: SampleShape = SampleShape(),
        *,
        vocabulary: Vocabulary | None = None,
        impression_filter: ImpressionFilter = ImpressionFilter.LABELLED,
        force: bool = False,
        may_be_empty: bool = False,
    ) -> SampleSet:
        """Return a split's samples, building them only if missing, incomplete or forced.

        If no ``vocabulary`` is given, the build fits one on the split. Samples encoded with a
        different version of the given vocabulary are treated as missing.
        """
        store = self.place(split, shape, vocabulary, impression_filter)
        manifest = store.record(_MANIFEST_FILE)
        stored_vocab = _load_vocabulary(store, shape)
        is_stale = (
            stored_vocab
            and vocabulary
            and stored_vocab.fingerprint != vocabulary.fingerprint
        )
        rebuild = bool(force or is_stale or not manifest or not stored_vocab)
        if rebuild:
            news = dataset.news(split)
            behaviors = dataset.behaviors(split)
            store.write_record(_MANIFEST_FILE, {})

            def write_articles() -> Vocabulary:
                if vocabulary:
                    vocab = _save_vocabulary(store, vocabulary.table, vocabulary.split)
                else:
                    vocab = _save_vocabulary(
                        store, fit_vocabulary(news, shape.title_len), split
                    )
                store.write(
                    "articles",
                    samples.build_article_tokens(news, vocab.table, shape.title_len),
                )
                return vocab

            def write_sample_lines() -> int:
                article_index = samples.build_article_index(news)
                lines = samples.sample_lines(
                    behaviors, article_index, shape.hist_slots, impression_filter
                )
                return samples.count_samples(store.write("lines", lines))

            stored_vocab, sample_count = run_concurrently(
                self.spark, write_articles, write_sample_lines
            )
            manifest = {"samples": sample_count}
            if sample_count:
                store.write_record(_MANIFEST_FILE, manifest)
        if not manifest["samples"] and not may_be_empty:
            raise NoSamplesError(split)
        loaded = _load_base_samples(store, shape)
        if num_revisions := len(manifest.get("revisions", ())):
            loaded = _open_revisions(store, shape, manifest).samples(num_revisions)
        return SampleSet(
            loaded.lines,
            loaded.articles,
            shape,
            stored_vocab,
            manifest["samples"],
            rebuild,
        )

    def refresh(
        self, dataset: Dataset, split: str, shape: SampleShape = SampleShape()
    ) -> SampleSet:
        """Apply a split's new deliveries and return its samples, encoded with its own vocabulary.

        Each new delivery is added to :class:`Revisions` and is committed once the manifest lists
        it. A full rebuild happens only if the samples' source lines are unknown: either they were
        not refreshed before the first delivery, or a delivery was left incomplete while another
        arrived.
        """
        store = self.place(split, shape)
        deliveries = appends.deliveries(dataset, split)
        statuses = [[delivery.name, delivery.is_complete] for delivery in deliveries]
        news, behaviors = (
            dataset.stored_split(table, split) for table in ("news", "behaviors")
        )
        manifest = store.record(_MANIFEST_FILE) or {}
        num_recorded = len(manifest.get("deliveries", ()))
        pending = deliveries[num_recorded:]
        if manifest.get("deliveries") != statuses[:num_recorded] or not all(
            d.is_complete for d in pending
        ):
            is_stale = bool(deliveries or num_recorded)
            sample_set = self.get(
                dataset, split, shape, force=is_stale, may_be_empty=True
            )
            manifest = {
                "samples": sample_set.count,
                "deliveries": statuses,
                "revisions": [],
            }
            manifest["folder"] = f"revisions-{uuid.uuid4().hex}"
            _open_revisions(store, shape, manifest).index(behaviors)
            store.write_record(_MANIFEST_FILE, manifest)
            return sample_set
        revisions = _open_revisions(store, shape, manifest)
        for revision_no, delivery in enumerate(
            pending, start=len(manifest["revisions"])
        ):
            changes = revisions.add(revision_no, delivery, news, behaviors)
            manifest["samples"] += changes.new_samples
            manifest["deliveries"].append([delivery.name, True])
            manifest["revisions"].append({"delivery": delivery.name, **asdict(changes)})
            manifest["vocabulary"] = _build_vocabulary_metadata(
                revisions.vocabulary(revision_no + 1), split
            )
            store.write_record(_MANIFEST_FILE, manifest)
        return self.get(dataset, split, shape, may_be_empty=True)

    def revisions(self, split: str, shape: SampleShape = SampleShape()) -> list[dict]:
        """Return each delivery's changes to a split's own samples since the last full build."""
        return (self.place(split, shape).record(_MANIFEST_FILE) or {}).get(
            "revisions", []
        )

    def vocabulary(
        self, dataset: Dataset, split: str, shape: SampleShape = SampleShape()
    ) -> Vocabulary:
        """Return a split's own saved vocabulary, fitting and saving one if it is missing."""
        store = self.place(split, shape)
        if stored_vocab := _load_vocabulary(store, shape):
            return stored_vocab
        return _save_vocabulary(
            store, fit_vocabulary(dataset.news(split), shape.title_len), split
        )

    def place(
        self,
        split: str,
        shape: SampleShape,
        vocabulary: Vocabulary | None = None,
        impression_filter: ImpressionFilter = ImpressionFilter.LABELLED,
    ) -> Dataset:
        """Return the dataset storing a sample set's ``lines``, ``articles`` and ``vocabulary``."""
        vocab_label = f"{vocabulary.split if vocabulary else 'own'}_words"
        dir_name = f"{shape.title_len}x{shape.hist_slots}-{vocab_label}-{impression_filter.name.lower()}"
        return Dataset(self.spark, folders.join(self.root, split, dir_name))


def _load_base_samples(store: Dataset, shape: SampleShape) -> samples.Samples:
    lines = folders.read_table(
        store.spark, samples.SAMPLE_LINES_SCHEMA, store.path("lines")
    )
    articles = folders.read_table(
        store.spark, samples.ARTICLE_TOKENS_SCHEMA, store.path("articles")
    )
    return samples.Samples(lines, articles, shape)


def _open_revisions(store: Dataset, shape: SampleShape, manifest: dict) -> Revisions:
    revisions_dir = folders.join(store.root, manifest["folder"])
    return Revisions(
        store.spark,
        revisions_dir,
        _load_base_samples(store, shape),
        store.table("vocabulary"),
    )


def _load_vocabulary(store: Dataset, shape: SampleShape) -> Vocabulary | None:
    manifest = store.record(_MANIFEST_FILE) or {}
    if num_revisions := len(manifest.get("revisions", ())):
        vocab_df = _open_revisions(store, shape, manifest).vocabulary(num_revisions)
        return Vocabulary(vocab_df, **manifest["vocabulary"])
    metadata = store.record(_VOCABULARY_FILE)
    return Vocabulary(store.table("vocabulary"), **metadata) if metadata else None


def _save_vocabulary(store: Dataset, vocab_df: DataFrame, split: str) -> Vocabulary:
    """Overwrite a sample set's vocabulary and invalidate any samples encoded with the old one."""
    for file_name in (_MANIFEST_FILE, _VOCABULARY_FILE):
        store.write_record(file_name, {})
    vocab_df = store.write("vocabulary", vocab_df)
    metadata = _build_vocabulary_metadata(vocab_df, split)
    store.write_record(_VOCABULARY_FILE, metadata)
    return Vocabulary(vocab_df, **metadata)


def _build_vocabulary_metadata(vocab_df: DataFrame, split: str) -> dict:
    stats = vocab_df.agg(F.count("*"), bit_xor(xxhash64("token", "token_id")))
    [(token_count, fingerprint)] = stats.collect()
    return {"split": split, "size": token_count + 1, "fingerprint": fingerprint or 0}

"""Jobs that parse the behavior log, tokenize titles, and index ids and tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from clickrank.functions.arrays import pad_title
from clickrank.functions.text import lower_case, pieces
from clickrank.operators import batching, catalogue, dictionaries, impressions
from clickrank.plans.frames import spread, run_concurrently
from clickrank.plans.lineage import resolve_output_dir
from clickrank.plans.lookup import Lookup
from clickrank.shape import TITLE_LEN, SampleShape
from clickrank.sources.dataset import Dataset
from clickrank.sources.increments import AppendTable
from clickrank.sources.schemas import LIST_FIELDS

# Commit marker, written after the id dictionaries so a partial write is not treated as complete.
_DICTIONARY_METADATA_FILE = "id_dictionaries.json"


def normalize_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's history and impressions from strings or arrays into clean arrays."""
    log = Dataset(spark, data_dir).behaviors()
    return impressions.normalize_lists(log.select("line_no", *LIST_FIELDS))


def parse_shown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the behavior log into one row per labelled impression item."""
    log = Dataset(spark, data_dir).behaviors()
    impressions_df = impressions.explode_impressions(log, "line_no", "split", "user_id")
    return impressions_df.select(
        "line_no", "pos", "split", "user_id", "item_id", "label"
    )


def rejected_shown_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the impression elements that sample building skips, with a rejection reason."""
    rejected_df = impressions.find_rejected_elements(
        Dataset(spark, data_dir).behaviors()
    )
    return Dataset.for_output(spark, output_dir, "rejected").write(
        "rejected_items", rejected_df
    )


def tokenize_titles(
    spark: SparkSession, data_dir: str, title_len: int = TITLE_LEN
) -> DataFrame:
    """Return each title's first ``title_len`` lowercase tokens and its untruncated token count."""
    news_df = Dataset(spark, data_dir).news()
    return news_df.withColumn("words", pieces(lower_case(col("title")))).select(
        "line_no",
        F.slice("words", 1, title_len).alias("words"),
        size("words").alias("word_count"),
    )


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title_len: int = TITLE_LEN,
) -> DataFrame:
    """Fit and save a vocabulary on the train titles, assigning ids by first occurrence."""
    vocabulary_df = dictionaries.fit_vocabulary(
        Dataset(spark, data_dir).news("train"), title_len
    )
    return Dataset.for_output(spark, output_dir, "vocabulary").write(
        "vocabulary", vocabulary_df
    )


def fit_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous indices to the train split's users and items in lexicographic order."""
    return dictionaries.fit_id_dictionaries(Dataset(spark, data_dir).behaviors("train"))


def encode_titles(
    spark: SparkSession, data_dir: str, title_len: int = TITLE_LEN
) -> DataFrame:
    """Encode all titles with the train vocabulary, so token ids are consistent across splits."""
    dataset = Dataset(spark, data_dir)
    shape = SampleShape(title_len)
    vocabulary = Lookup(
        dictionaries.fit_vocabulary(dataset.news("train"), title_len), ["token"]
    )
    articles_df = catalogue.tokenize_articles(dataset.news(), title_len)
    return catalogue.encode_words(articles_df, vocabulary).select(
        "split",
        "id",
        pad_title(col("tokens"), shape).alias("token_ids"),
        pad_title(col("tokens_in_place"), shape).alias("ids_in_place"),
        (size("tokens_in_place") - size("tokens")).alias("unknown_words"),
    )


def build_interactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train log as index-encoded (user, item, label) rows.

    Also writes both id dictionaries and the malformed elements that were skipped.
    """
    log = Dataset(spark, data_dir).behaviors("train")
    output = Dataset.for_output(spark, output_dir, "interactions")
    dictionaries_df, _ = run_concurrently(
        spark,
        lambda: _save_id_dictionaries(log, output),
        lambda: output.write("rejected_items", impressions.find_rejected_elements(log)),
    )
    encoded_df = dictionaries.encode_ids(
        dictionaries.extract_interactions(log), dictionaries_df
    )
    return output.write("interactions", encoded_df)


def encode_with_saved_dictionaries(
    spark: SparkSession,
    data_dir: str,
    dictionary_dir: str | None = None,
    split: str = "dev",
) -> DataFrame:
    """Encode a later split with the saved train dictionaries, fitting them first if missing."""
    dataset = Dataset(spark, data_dir)
    store = Dataset.for_output(spark, dictionary_dir, "ids")
    if not store.record(_DICTIONARY_METADATA_FILE):
        _save_id_dictionaries(dataset.behaviors("train"), store)
    impressions_df = impressions.explode_impressions(
        dataset.behaviors(split), "line_no", "user_id"
    )
    return dictionaries.encode_ids(impressions_df, store.table("id_dictionaries"))


def extend_dictionaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, split: str = "dev"
) -> DataFrame:
    """Append a split's new users, items and words to the saved dictionaries.

    Existing indices are preserved, so trained embedding rows stay valid. ``is_new`` flags entries
    that were not in the train split.
    """
    dataset = Dataset(spark, data_dir)
    root = resolve_output_dir(spark, store_dir, "dictionaries")
    table = AppendTable(
        spark, root, "kind string, entry string, idx bigint, is_new boolean"
    )
    if table.is_new():
        initial_df = dictionaries.fit_all_dictionaries(
            dataset.behaviors("train"), dataset.news("train")
        )
        table.add(initial_df.withColumn("is_new", lit(False)))
    new_df = dictionaries.fit_all_dictionaries(
        dataset.behaviors(split), dataset.news(split), table.read()
    )
    table.add(new_df.withColumn("is_new", lit(True)))
    return table.read()


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    shards: int = 4,
    batch_size: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Shuffle the train rows for each epoch and assign them to worker shards and batches."""
    log = Dataset(spark, data_dir).behaviors("train")
    keys_df = impressions.explode_impressions(spread(log, "line_no"), "line_no").select(
        "line_no", "pos"
    )
    return batching.assign_batches(
        keys_df, keys_df.columns, range(epochs), shards, batch_size, seed
    )


def _save_id_dictionaries(log: DataFrame, store: Dataset) -> DataFrame:
    store.write_record(_DICTIONARY_METADATA_FILE, {})
    dictionaries_df = store.write(
        "id_dictionaries", dictionaries.fit_id_dictionaries(log), "kind"
    )
    store.write_record(_DICTIONARY_METADATA_FILE, {"kinds": dictionaries.ID_KINDS})
    return dictionaries_df

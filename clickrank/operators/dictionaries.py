"""Dense numbers for words, users and items, fitted and kept as tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, stack, when

from clickrank.operators.catalogue import explode_title_words
from clickrank.operators.impressions import explode_impressions
from clickrank.plans.frames import spread, union
from clickrank.plans.lookup import Lookup, sample_for_skew
from clickrank.plans.numbering import number_rows
from clickrank.shape import PAD_ID, TITLE_LEN

ID_KINDS = ("user", "item")


def fit_vocabulary(news: DataFrame, title_len: int = TITLE_LEN) -> DataFrame:
    """``token`` and ``token_id``, numbered after the padding id in order of first appearance."""
    return _assign_token_ids(extract_word_entries(news, title_len), after=PAD_ID)


def fit_vocabulary_increment(
    news: DataFrame, vocabulary: DataFrame, title_len: int = TITLE_LEN
) -> DataFrame:
    """The rows by which later catalogue lines lengthen a :func:`fit_vocabulary`."""
    known = vocabulary.select(col("token").alias("entry"))
    [last] = vocabulary.agg(coalesce(F.max("token_id"), lit(PAD_ID))).first()
    return _assign_token_ids(
        extract_word_entries(news, title_len).join(known, "entry", "left_anti"), last
    )


def fit_id_dictionaries(log: DataFrame) -> DataFrame:
    """``kind``, ``entry`` and ``idx``: users and items, each numbered from 0 in text order."""
    return number_rows(extract_id_entries(log), ["entry"], "idx", within="kind")


def fit_all_dictionaries(
    log: DataFrame, news: DataFrame, saved: DataFrame | None = None
) -> DataFrame:
    """Users, items and words as one table of ``kind``, ``entry`` and ``idx``.

    Given a ``saved`` table of that form, only the entries it lacks, numbered on from its last ones.
    """
    entries = union([extract_id_entries(log), extract_word_entries(news)])
    first_free = {**dict.fromkeys(ID_KINDS, 0), "word": PAD_ID + 1}
    if saved is not None:
        entries = entries.join(saved, ["kind", "entry"], "left_anti")
        first_free.update(saved.groupBy("kind").agg(F.max("idx") + 1).collect())
    start = coalesce(
        *(when(col("kind") == kind, idx) for kind, idx in first_free.items())
    )
    numbered = number_rows(entries, ["first_use", "entry"], "rank", within="kind")
    return numbered.select("kind", "entry", (start + col("rank")).alias("idx"))


def extract_word_entries(news: DataFrame, title_len: int = TITLE_LEN) -> DataFrame:
    """Each distinct title word as an ``entry``, with a ``first_use`` that orders them."""
    # One decimal instead of a (line, place) struct keeps the aggregation hash-based.
    use = col("line_no").cast("decimal(19,0)") * title_len + col("place")
    return (
        explode_title_words(news, title_len)
        .groupBy(col("token").alias("entry"))
        .agg(F.min(use).alias("first_use"))
        .withColumn("kind", lit("word"))
    )


def extract_id_entries(log: DataFrame) -> DataFrame:
    """The distinct ``kind`` and ``entry`` of the ids in :func:`interactions`."""
    both = stack(lit(2), lit("user"), "user_id", lit("item"), "item_id")
    return extract_interactions(log).select(both.alias("kind", "entry")).distinct()


def extract_interactions(log: DataFrame) -> DataFrame:
    """The labelled articles shown to known users."""
    known = spread(log, "line_no").filter(isnotnull("user_id"))
    return explode_impressions(known, "line_no", "user_id")


def encode_ids(shown: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace ``user_id`` and ``item_id`` by their numbers; an unknown id gives null."""
    encoded = shown
    for kind in ID_KINDS:
        entries = dictionaries.filter(col("kind") == kind).select("entry", "idx")
        numbers = Lookup(entries.toDF(f"{kind}_id", f"{kind}_idx"), [f"{kind}_id"])
        encoded = numbers.join(encoded, probe=sample_for_skew(shown))
    return encoded.select("line_no", "pos", "user_idx", "item_idx", "label")


def _assign_token_ids(entries: DataFrame, after: int) -> DataFrame:
    numbered = number_rows(entries, ["first_use"], "rank")
    token_id = (col("rank") + after + 1).cast("int")
    return numbered.select(col("entry").alias("token"), token_id.alias("token_id"))

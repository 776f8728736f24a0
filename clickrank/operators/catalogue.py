"""Deduplicate catalogue records into articles and encode their titles as token ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from clickrank.functions.arrays import collect_in_order
from clickrank.functions.text import title_words
from clickrank.plans.frames import spread
from clickrank.plans.lookup import Lookup
from clickrank.shape import PAD_ID, TITLE_LEN

# The id comes first because Spark sorts fastest when the leading column has high cardinality.
ARTICLE_KEY = ("id", "split")


def assign_article_numbers(news_df: DataFrame) -> DataFrame:
    """Return one row per split and non-null id, with its last ``line_no`` as the ``article`` key."""
    valid_df = news_df.filter(isnotnull("id"))
    return valid_df.groupBy(*ARTICLE_KEY).agg(F.max("line_no").alias("article"))


def get_latest_articles(news_df: DataFrame, *fields: str) -> DataFrame:
    """Return the ``fields`` of the latest record for each split and non-null id."""
    latest_record = max_by(struct(*fields), "line_no").alias("last_line")
    articles_df = (
        news_df.filter(isnotnull("id")).groupBy(*ARTICLE_KEY).agg(latest_record)
    )
    return articles_df.select(*ARTICLE_KEY, "last_line.*")


def tokenize_articles(
    news_df: DataFrame, title_len: int = TITLE_LEN, *fields: str
) -> DataFrame:
    """Return each article's latest ``fields`` and the first ``title_len`` ``words`` of its title."""
    articles_df = get_latest_articles(spread(news_df, *ARTICLE_KEY), *fields, "title")
    return articles_df.withColumn("words", title_words(col("title"), title_len)).drop(
        "title"
    )


def explode_title_words(news_df: DataFrame, title_len: int = TITLE_LEN) -> DataFrame:
    """Explode titles into ``token`` and position (``place``) rows, including superseded records."""
    words = title_words(col("title"), title_len)
    return news_df.select("split", "line_no", posexplode(words).alias("place", "token"))


def encode_words(articles_df: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Replace each article's ``words`` with unpadded token ids.

    ``tokens`` omits out-of-vocabulary words; ``tokens_in_place`` replaces them with the padding id.
    """
    group_cols = articles_df.drop("words").columns
    words_df = articles_df.select(
        *group_cols, posexplode_outer("words").alias("place", "token")
    )
    token_ids = collect_in_order("place", "token_id", where=isnotnull("place"))[
        "token_id"
    ]
    return (
        vocabulary.join(words_df)
        .fillna({"token_id": PAD_ID})
        .groupBy(*group_cols)
        .agg(token_ids.alias("tokens_in_place"))
        .withColumn("tokens", array_remove("tokens_in_place", PAD_ID))
    )


def find_changed_articles(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or modified incoming articles, with ``change`` set to inserted or updated."""
    fields = struct(*(name for name in incoming_df.columns if name not in ARTICLE_KEY))
    before_df = existing_df.select(*ARTICLE_KEY, fields.alias("before"))
    return (
        incoming_df.join(before_df, list(ARTICLE_KEY), "left")
        .filter(~fields.eqNullSafe(col("before")))
        .withColumn("change", when(isnull("before"), "inserted").otherwise("updated"))
        .drop("before")
    )

"""Extract entity mentions from the catalogue and build article vectors from entity embeddings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_union,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    flatten,
    forall,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    size,
    transform,
    when,
    zip_with,
)

from clickrank.operators.catalogue import ARTICLE_KEY, get_latest_articles
from clickrank.plans.frames import spread
from clickrank.plans.lookup import Lookup

ENTITY_WIDTH = 100
_MENTION_FIELDS = ("title_entities", "abstract_entities")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_entity_ids(mentions: Column) -> Column:
    """Extract ``EntityId`` strings from a JSON array of objects, or ``[]`` for any other input."""
    # from_json accepts a single object and ignores trailing text. Wrapping the input in an outer
    # array rejects both. The second element holds the input's hash, so that the input cannot
    # close the wrapper early and still pass validation.
    checksum = md5(mentions)
    wrapped = concat(lit("["), mentions, lit(',[{"_seal":"'), checksum, lit('"}]]'))
    parsed = from_json(
        wrapped,
        "array<array<struct<EntityId: variant, _seal: string>>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_ids(parts: Column) -> Column:
        objects = get(parts, 0)
        checksum_matches = get(get(parts, 1), 0)["_seal"] == checksum
        well_formed = checksum_matches & forall(objects, lambda item: item.isNotNull())
        ids = F.filter(
            objects["EntityId"], lambda value: schema_of_variant(value) == "STRING"
        )
        return when(well_formed, ids.cast("array<string>")).otherwise(array())

    return flatten(transform(array(parsed), extract_ids))


def mean_entity_vectors(
    news: DataFrame, vectors: DataFrame, width: int = ENTITY_WIDTH
) -> DataFrame:
    """Compute the mean entity embedding, ``vec``, for each article.

    ``entities`` counts the article's distinct entities and ``matched`` those with an embedding.
    Embeddings that do not have exactly ``width`` values are ignored.
    """
    entity_ids = array_union(
        *(parse_entity_ids(col(field)) for field in _MENTION_FIELDS)
    )
    articles = get_latest_articles(
        spread(news, *ARTICLE_KEY).withColumn("named", entity_ids), "named"
    )
    mentions = articles.select(*ARTICLE_KEY, explode_outer("named").alias("entity_id"))
    vector_lookup = Lookup(
        vectors.filter(size("vec") == width), ["entity_id"], pinned=True
    )
    article_vectors = (
        vector_lookup.join(mentions)
        .groupBy(*ARTICLE_KEY)
        .agg(
            count("entity_id").cast("int").alias("entities"),
            collect_list("vec").alias("all"),
        )
    )
    num_matched = size("all")
    mean = aggregate(
        "all",
        array_repeat(lit(0.0), width),
        lambda acc, vec: zip_with(acc, vec, lambda a, b: a + b),
        lambda acc: transform(acc, lambda value: value / num_matched),
    )
    return article_vectors.select(
        "split",
        "id",
        "entities",
        num_matched.alias("matched"),
        when(num_matched > 0, mean).alias("vec"),
    )

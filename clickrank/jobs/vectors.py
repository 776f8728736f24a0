"""Jobs that initialize, compute or quantize embedding tables.

``version`` and ``registry_dir`` select a saved model; see :func:`clickrank.models.registry.load`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from clickrank.functions.text import title_words
from clickrank.models import registry
from clickrank.models.attention import AttentionModel
from clickrank.operators import embeddings, entities, quantization
from clickrank.operators.catalogue import (
    ARTICLE_KEY,
    tokenize_articles,
    get_latest_articles,
)
from clickrank.operators.dictionaries import fit_id_dictionaries, extract_word_entries
from clickrank.operators.impressions import explode_impressions
from clickrank.plans.frames import spread, union
from clickrank.plans.lineage import resolve_output_dir, checkpoint_table
from clickrank.plans.lookup import Lookup
from clickrank.sources import text_files
from clickrank.sources.dataset import Dataset
from clickrank.sources.increments import UpsertTable


def init_word_embeddings(
    spark: SparkSession, data_dir: str, width: int = 256, seed: int = 42
) -> DataFrame:
    """Initialize the attention model's word embeddings for the train vocabulary."""
    num_words = extract_word_entries(Dataset(spark, data_dir).news("train")).count()
    return embeddings.word_embeddings(spark, num_words + 1, width, seed)


def init_id_embeddings(
    spark: SparkSession, data_dir: str, width: int = 64, seed: int = 42
) -> DataFrame:
    """Initialize the two-tower model's user and item embeddings for the train dictionaries."""
    log = Dataset(spark, data_dir).behaviors("train")
    return embeddings.id_embeddings(fit_id_dictionaries(log), width, seed)


def lookup_word_vectors(
    spark: SparkSession,
    data_dir: str,
    split: str = "train",
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Look up the attention model's word vectors for every title in a split, in token order."""
    dataset = Dataset(spark, data_dir)
    model = registry.load(dataset, AttentionModel.kind, version, registry_dir)
    articles_df = tokenize_articles(dataset.news(split), model.shape.title_len)
    return model.word_vectors(articles_df).drop("split")


def encode_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Write one vector per catalogue article using the attention model's title encoder."""
    dataset = Dataset(spark, data_dir)
    model = registry.load(dataset, AttentionModel.kind, version, registry_dir)
    vectors_df = model.encode_articles(
        tokenize_articles(dataset.news(), model.shape.title_len)
    )
    output = Dataset.for_output(spark, output_dir, "article-vectors")
    return output.write("article_vectors", vectors_df.select("split", "id", "vec"))


def refresh_article_vectors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Upsert article vectors from a delivery, encoding only titles with new or changed wording.

    A new store is bootstrapped from the catalogue in ``data_dir``. Each vector is stored with its
    model's fingerprint, and vectors produced by a different model are also recomputed.
    """
    dataset = Dataset(spark, data_dir)
    model = registry.load(dataset, AttentionModel.kind, version, registry_dir)
    root = resolve_output_dir(spark, store_dir, "article-vectors")
    schema = "split string, id string, title string, model bigint, vec array<double>"
    table = UpsertTable(spark, root, schema, ARTICLE_KEY)
    fingerprint = lit(model.fingerprint()).cast("long")

    def with_words(df: DataFrame) -> DataFrame:
        return df.withColumn("words", title_words(col("title"), model.shape.title_len))

    def encode_and_upsert(df: DataFrame) -> int:
        df = checkpoint_table(
            df.select(*ARTICLE_KEY, "title", fingerprint.alias("model"))
        )
        vectors_df = model.encode_articles(with_words(df).select(*ARTICLE_KEY, "words"))
        return table.add(
            vectors_df.select(*ARTICLE_KEY, "vec").join(df, list(ARTICLE_KEY))
        )

    if table.is_new():
        encode_and_upsert(
            get_latest_articles(spread(dataset.news(), *ARTICLE_KEY), "title")
        )
    incoming_df = get_latest_articles(
        text_files.parse_delivered_table(dataset.table("delivery_lines"), "news"),
        "title",
    )
    existing_df = table.read()
    is_current_model = col("model") == fingerprint
    reusable_df = with_words(existing_df.filter(is_current_model))
    changed_df = with_words(incoming_df).join(
        reusable_df, [*ARTICLE_KEY, "words"], "left_anti"
    )
    stale_df = existing_df.filter(~is_current_model).join(
        incoming_df, list(ARTICLE_KEY), "left_anti"
    )
    increment_id = encode_and_upsert(union([changed_df, stale_df]))
    is_recomputed = (col("increment") == increment_id).alias("recomputed")
    return table.read().select("split", "id", is_recomputed, "vec")


def encode_histories(
    spark: SparkSession,
    data_dir: str,
    version: int | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute one user vector per log row from its click history."""
    dataset = Dataset(spark, data_dir)
    model = registry.load(dataset, AttentionModel.kind, version, registry_dir)
    return model.scorer(dataset.news()).encode_histories(dataset.behaviors(), "line_no")


def cosine_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct user-item pair in the log by cosine similarity of its stored vectors."""
    dataset = Dataset(spark, data_dir)
    impressions_df = explode_impressions(
        spread(dataset.behaviors(), "line_no"), "user_id"
    )
    pairs_df = impressions_df.groupBy("user_id", "item_id").agg(
        count("*").alias("times_shown")
    )
    return embeddings.add_cosine_scores(pairs_df, dataset.table("id_vectors"))


def quantize_id_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quantize user and item vectors to int8 and write the codes, per-kind scales and errors."""
    vectors_df = Dataset(spark, data_dir).table("id_vectors")
    output = Dataset.for_output(spark, output_dir, "id-codes")
    scales = Lookup(
        output.write("scales", quantization.fit_scales(vectors_df, "kind")), ["kind"]
    )
    codes_df = output.write(
        "codes", quantization.quantize(vectors_df, scales).drop("vec", "scale")
    )
    return scales.join(codes_df, "inner").select(
        "kind", "owner_id", "scale", "codes", "max_error"
    )


def article_entity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding of the entities mentioned in each article."""
    dataset = Dataset(spark, data_dir)
    parsed_df = text_files.parse_vector_lines(
        spread(dataset.table("entity_lines"), "line_no")
    )
    return entities.mean_entity_vectors(
        dataset.news(), text_files.get_latest_vectors(parsed_df)
    )

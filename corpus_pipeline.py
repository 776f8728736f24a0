"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages but
the last preserve their input columns, regardless of name, and all accept empty tables. Cheap filters
run first so that the expensive stages process fewer documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from clickrank.llm.decontamination import drop_contaminated
from clickrank.llm.language import LanguageBloomFilters
from clickrank.llm.pii import PiiModel
from clickrank.llm.simhash import drop_near_duplicates
from clickrank.llm.tables import prepare_text_table, read_table
from clickrank.llm.tokenizer import PieceTokenizer
from clickrank.plans.lineage import ScratchSpace
from clickrank.sources import folders


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the ``lang`` labels and drop documents that match none of them.

    Null texts and texts with no letters are dropped. Unlabeled rows are classified by their text
    like any other row. If no row has a label, only null and letterless texts are dropped.
    """
    docs = prepare_text_table(docs)
    return LanguageBloomFilters.fit(docs).keep_recognized(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster and deduplicate identical rows.

    Null and blank texts form one cluster. A row with a null ID is kept only if its whole cluster
    has null IDs. Rows that share an ID are evaluated independently by their text.
    """
    return drop_near_duplicates(prepare_text_table(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        prepare_text_table(docs), read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if present. No rows are dropped."""
    docs = prepare_text_table(docs)
    redacted_df = PiiModel.bootstrap(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and verify the round trip. Null texts have no tokens."""
    encoded_df = PieceTokenizer.load(spark).encode(
        prepare_text_table(docs), verify=True
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and read back by the next stage, which
    limits recomputation after an executor failure. It is deleted once the next output is written.
    """
    scratch, previous_name = ScratchSpace(spark), None
    docs = spark.read.parquet(folders.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = scratch.write(name, stage(spark, docs, sf_dir))
        if previous_name:
            scratch.release(previous_name)
        previous_name = name
    return docs

"""Spark jobs that run the corpus operators on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    isnull,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    some,
    substring_index,
    transform,
    when,
)

from clickrank.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    language,
    lexical_search,
    pii,
    quality,
    simhash,
    substrings,
    urls,
    warc,
)
from clickrank.llm.identifiers import KINDS
from clickrank.llm.sharding import assign_shards
from clickrank.llm.tables import read_table
from clickrank.llm.tokenizer import PieceTokenizer
from clickrank.plans.lineage import resolve_output_dir, materialize_parquet
from clickrank.plans.lookup import Lookup

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: int = simhash.HAMMING_RADIUS,
    shingle_words: int = simhash.SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    components = simhash.near_duplicate_components(
        docs, radius=radius, shingle_words=shingle_words
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_personal_data(
    spark: SparkSession, data_dir: str, *, min_confidence: float = pii.MIN_CONFIDENCE
) -> DataFrame:
    """Count and locate each document's email addresses, IP addresses, card and phone numbers.

    The per-kind counts and ``base_sha256`` cover identifiers detected by format. ``spans`` also
    includes those detected by context, as ``kind:start:end`` with code point offsets.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = pii.PiiModel.bootstrap(docs, min_confidence=min_confidence).find(docs)
    return detections.select(
        "doc_id",
        *(_count_spans_of_kind(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (size("spans") - size("base_spans")).cast("long").alias("n_by_context"),
    )


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, and return the records read back.

    The job fails if any record fails validation on read.
    """
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(pages, archive_dir, min_revisit_bytes=min_revisit_bytes)
    error_message = format_string("%s at byte %d of %s", "status", "offset", "archive")
    is_page = when(col("status") == "ok", col("record_type") != "metadata")
    records = warc.read_archives(spark, archive_dir, payloads=False)
    return records.filter(is_page.otherwise(raise_error(error_message))).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def find_benchmark_items(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = decontamination.THRESHOLD,
    shingle_words: int = decontamination.SHINGLE_WORDS,
) -> DataFrame:
    """Return the benchmark items found in each document and its highest containment score."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    docs_with_matches = decontamination.with_benchmark_matches(
        docs, items, threshold=threshold, shingle_words=shingle_words
    )
    return docs_with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_distinct("matches.item_id").alias("item_ids"),
    )


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    documents_per_language: int = language.DOCUMENTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split.

    The remaining 25% is marked ``held_out`` so it can be used to measure accuracy.
    """
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", coalesce(is_held_out, lit(False)))
    model = language.LanguageBloomFilters.fit(
        docs.filter("NOT held_out"), documents_per_language=documents_per_language
    )
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[str] = URL_RULES,
    block_above: float = urls.BLOCK_THRESHOLD,
) -> DataFrame:
    """Allow or block each URL by its longest matching rule, falling back to a lexical score."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = urls.classify_urls(
        pages, list(map(urls.Rule.parse, rules)), block_above=block_above
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove passages duplicated in the corpus; return word counts and the remaining text's hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.remove_repeated_passages(
        docs, window=window, keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with a SentencePiece model and verify the encode/decode round trip."""
    docs = read_table(spark, data_dir, "documents")
    encoded = PieceTokenizer.load(spark, model_path).encode(docs, verify=True)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def judge_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_documents: int = quality.SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Compute length, symbol and repetition metrics, and flag the documents to keep.

    ``base_failed`` marks texts that are too short or too repetitive. The style rule cascade
    applies only to the remaining texts.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cascade = quality.RuleCascade.fit(
        docs, quality.STYLE_RULES, sample_documents=sample_documents
    )
    docs, text_stats = quality.with_words(docs, "text")
    metrics = {
        "n_words": text_stats.n_words,
        "word_chars": text_stats.word_chars,
        "n_symbols": text_stats.n_symbols,
        "n_dup_lines": text_stats.n_dup_lines,
        "n_repeat_words": text_stats.n_repeat_words,
    }
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = quality.too_short(n_words) | quality.is_too_repetitive(
        n_repeated, n_words
    )
    passes_filters = ~col("base_failed") & isnull(cascade.first_failure(text_stats))
    docs_with_metrics = docs.withColumns(metrics).withColumn("base_failed", base_failed)
    return docs_with_metrics.select(
        "doc_id", *metrics, "base_failed", passes_filters.alias("kept")
    )


def balance_shards(spark: SparkSession, data_dir: str, *, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    manifest = assign_shards(read_table(spark, data_dir, "documents"), shards)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a piecewise fingerprint of each document for comparison with later versions."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprints.with_fingerprints(docs).select("doc_id", "fingerprint")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by five filters, per language, for all 120 filter orderings.

    A document fails A if it has fewer than 200 words, B if fewer than half are distinct, C if over
    3% of its characters are uppercase, D if it contains any of ``#$%&*|``, and E if it duplicates
    an earlier text. ``good_lost`` and ``toxic_lost`` count the removed documents that any row of
    ``labels`` marks as high quality or toxic, respectively.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    label_flags = {"good_lost": col("quality") == 1, "toxic_lost": col("toxic") == 1}
    by_document = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = by_document.agg(
        *(some(flag).alias(name) for name, flag in label_flags.items())
    )
    labelled = Lookup(materialize_parquet(labels, "labels"), ["doc_id"]).join(
        filter_audit.compute_text_stats(docs)
    )
    filters = filter_audit.standard_filters()
    loss_cols = {name: col(name) for name in label_flags}
    return filter_audit.audit_filter_orders(labelled, filters, col("lang"), loss_cols)


def rank_documents(
    spark: SparkSession, data_dir: str, *, top: int = lexical_search.TOP_K
) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by lexical relevance."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.top_documents(docs, items, top)


def _count_spans_of_kind(kind: str) -> Column:
    return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans_col: str) -> Column:
    formatted = transform(
        spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")

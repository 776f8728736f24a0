"""Streaming ingestion into the stored behavior log, article catalogue and training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, split_part, struct
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from clickrank.functions.text import title_words
from clickrank.operators import samples
from clickrank.operators.catalogue import ARTICLE_KEY
from clickrank.operators.dictionaries import fit_vocabulary
from clickrank.plans.lookup import Lookup
from clickrank.plans.numbering import number_rows, row_index_in_partition
from clickrank.shape import TITLE_LEN, SampleShape
from clickrank.sources import folders
from clickrank.sources.dataset import Dataset
from clickrank.sources.schemas import BEHAVIOR_FIELDS, TABLE_SCHEMAS
from clickrank.sources.text_files import parse_lines
from clickrank.streaming.job import StreamJob, make_batch_sink


class IngestBehaviors(StreamJob):
    """Ingests log files landing in ``<source>/<split>/`` into a dataset's ``behaviors`` table.

    Each micro-batch writes its own partition, so replays are idempotent. Line numbers continue
    from the previous batch, in file arrival order.
    """

    source_table = "behaviors"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._store = Dataset(spark, output_dir)

    def result(self) -> DataFrame:
        schema = (
            "split string, impression_id string, user_id string, shown_at string, "
            "history array<string>, impressions array<string>"
        )
        paths = [self._store.path("behaviors")] if self._store.has("behaviors") else []
        return folders.read_table(self.spark, schema, *paths).select(
            "split", *BEHAVIOR_FIELDS
        )

    def _read(self, reader: DataStreamReader, source_dir: str) -> DataFrame:
        lines = reader.text(folders.join(source_dir, "*"), lineSep="\n")
        parent_dir = split_part("_metadata.file_path", lit("/"), lit(-2))
        sort_columns = (
            f"_metadata.file_{field}"
            for field in ("modification_time", "path", "block_start")
        )
        return lines.select(
            parent_dir.alias("split"),
            struct(*sort_columns).alias("arrival"),
            col("value").alias("raw_line"),
        )

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store_batch)

    def _store_batch(self, lines: DataFrame, batch_id: int) -> None:
        def get_metadata_path(batch_no: int) -> str:
            return f"behaviors.parquet/batch={batch_no}/_lines.json"

        if self._store.record(get_metadata_path(batch_id)):
            return
        offset = (
            self._store.record(get_metadata_path(batch_id - 1))["next_line_no"]
            if batch_id
            else 0
        )
        indexed = number_rows(
            lines.withColumn("row", row_index_in_partition()),
            ["arrival", "row"],
            "place",
        )
        numbered = indexed.select(
            (col("place") + offset).alias("line_no"), "split", "raw_line"
        )
        partition_path = folders.join(
            self._store.path("behaviors"), f"batch={batch_id}"
        )
        folders.write_table(
            parse_lines(numbered, self.source_table), partition_path, ["split"]
        )
        self._store.write_record(
            get_metadata_path(batch_id), {"next_line_no": offset + indexed.count()}
        )


class UpsertCatalogue(StreamJob):
    """Upserts each article's tokenised title from its highest ``line_no``, in any arrival order."""

    source_table = "news"

    def __init__(
        self, spark: SparkSession, output_dir: str, title_len: int = TITLE_LEN
    ) -> None:
        super().__init__(spark, output_dir)
        self.title_len = title_len
        self._articles = self._upsert_table(
            "catalogue",
            "split string, id string, line_no bigint, title string, words array<string>, "
            "versions bigint",
            ARTICLE_KEY,
        )

    def result(self) -> DataFrame:
        return self._articles.read().drop("increment")

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        articles = (
            stream.filter(isnotnull("id"))
            .groupBy(*ARTICLE_KEY)
            .agg(
                F.max("line_no").alias("line_no"),
                max_by("title", "line_no").alias("title"),
                count("*").alias("versions"),
            )
            .withColumn("words", title_words(col("title"), self.title_len))
        )
        return articles.writeStream.outputMode("update").foreachBatch(
            make_batch_sink(self._articles)
        )


class AppendSamples(StreamJob):
    """Builds samples from one split's incoming log lines and appends them to a training set.

    The vocabulary and the encoded catalogue are built from ``news`` on the first run and persisted,
    so token IDs stay stable across restarts even if the catalogue changes.
    """

    source_table = "behaviors"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        news: DataFrame,
        split: str = "train",
        shape: SampleShape = SampleShape(),
    ) -> None:
        super().__init__(spark, output_dir)
        self.news = news
        self.split = split
        self.shape = shape
        self._vocabulary = self._append_table("vocabulary", TABLE_SCHEMAS["vocabulary"])
        self._articles = self._append_table("articles", samples.ARTICLE_TOKENS_SCHEMA)
        self._lines = self._append_table("sample_lines", samples.SAMPLE_LINES_SCHEMA)

    def result(self) -> DataFrame:
        return self.stored().digests().drop("split")

    def stored(self) -> samples.Samples:
        """Return the samples written so far, for training or for reading at their full shape."""
        return samples.Samples(self._lines.read(), self._articles.read(), self.shape)

    def _write(self, stream: DataFrame) -> DataStreamWriter:
        article_index = self._fixed_catalogue()
        slots = self.shape.hist_slots
        sink = make_batch_sink(
            self._lines,
            lambda batch_df: samples.sample_lines(batch_df, article_index, slots),
        )
        return stream.filter(col("split") == self.split).writeStream.foreachBatch(sink)

    def _fixed_catalogue(self) -> Lookup:
        news = self.news.filter(col("split") == self.split)
        title_len = self.shape.title_len
        if self._vocabulary.is_new():
            self._vocabulary.add(fit_vocabulary(news, title_len))
        if self._articles.is_new():
            self._articles.add(
                samples.build_article_tokens(news, self._vocabulary.read(), title_len)
            )
        return Lookup(self._articles.read().drop("tokens"), ARTICLE_KEY)

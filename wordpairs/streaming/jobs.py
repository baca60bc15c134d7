"""Streaming jobs over folders where count files land.

Each job reads landed Parquet files of count records (``file_name, corpus, rec_key,
landed_at, line``) as a stream, oldest file first, and keeps a stored result current.
State and progress live in a checkpoint folder, so a stopped job restarts where it
left off: every record counts once, however often the job is stopped.

Jobs run with an ``availableNow`` trigger: they process every file present when they
start, in micro-batches of ``max_files`` files, and stop. Run them again (or on a
schedule) as more files land. Late files, holding rows of old years, change the decades
they touch; nothing is ever finalised by a watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.functions.text import decade_of
from wordpairs.operators.parse import (
    classify_lines,
    parse_bigram_lines,
    parse_unigram_lines,
    rejected_lines,
    typed_ngrams,
)
from wordpairs.operators.ranking import top_pairs
from wordpairs.operators.stopwords import flag_stop_words, load_stopwords
from wordpairs.plans.collocations import CountTables, scored_from_counts
from wordpairs.schemas import GRAM_LINES_SCHEMA, QUARANTINE_COLUMNS, REPORT_COLUMNS, TYPED_NGRAM_COLUMNS
from wordpairs.session import broadcast_if_small, pin
from wordpairs.sources.tables import read_stop_lines
from wordpairs.streaming.sinks import ChangelogTable


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its stored tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"


# Files of one micro-batch. Every batch has a fixed cost, and the live report re-scores the
# decades it touches, so a backlog is read in few large batches.
FILES_PER_BATCH = 500


def landed_lines(spark: SparkSession, landing_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of count records from the Parquet files landing in ``landing_dir``.

    Files count however old they are: by default the source would skip those modified more
    than a week before the newest one, which is what files copied with their times look
    like. The price is that the checkpoint remembers every file it has seen.
    """
    return (
        spark.readStream.schema(GRAM_LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _stopwords(spark: SparkSession, stop_lines_path: str) -> DataFrame:
    return broadcast_if_small(load_stopwords(read_stop_lines(spark, stop_lines_path)))


# ------------------------------------------------------------------ running counts

TOTALS_SCHEMA = "corpus string, decade int, n bigint"
PAIR_COUNTS_SCHEMA = "corpus string, decade int, w1 string, w2 string, c12 bigint"


def stream_decade_totals(spark: SparkSession, word_landing: str, folders: StreamFolders, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Keep N per corpus and decade current as word files land; returns the stored table."""
    table = ChangelogTable(folders.table("decade_totals"), ["corpus", "decade"], TOTALS_SCHEMA)
    unigrams = parse_unigram_lines(landed_lines(spark, word_landing, max_files))
    totals = (
        unigrams.withColumn("decade", decade_of(F.col("year")))
        .groupBy("corpus", "decade")
        .agg(F.sum("match_count").alias("n"))
    )
    _run(totals.writeStream.outputMode("update").foreachBatch(table.write_batch), folders.checkpoint("decade_totals"))
    return table.current(spark)


def stream_pair_counts(
    spark: SparkSession,
    pair_landing: str,
    stop_lines_path: str,
    folders: StreamFolders,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep c12 of every non-stop pair current as pair files land; returns the stored table."""
    table = ChangelogTable(folders.table("pair_counts"), ["corpus", "decade", "w1", "w2"], PAIR_COUNTS_SCHEMA)
    stop = _stopwords(spark, stop_lines_path)
    bigrams = parse_bigram_lines(landed_lines(spark, pair_landing, max_files))
    flagged = flag_stop_words(flag_stop_words(bigrams, stop, "w1", "_s1"), stop, "w2", "_s2")
    counts = (
        flagged.where(~F.col("_s1") & ~F.col("_s2"))
        .withColumn("decade", decade_of(F.col("year")))
        .groupBy("corpus", "decade", "w1", "w2")
        .agg(F.sum("match_count").alias("c12"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(table.write_batch), folders.checkpoint("pair_counts"))
    return table.current(spark)


# ------------------------------------------------------------------ typed rows and quarantine


def _both_streams(spark: SparkSession, word_landing: str, pair_landing: str, max_files: int):
    return landed_lines(spark, word_landing, max_files), landed_lines(spark, pair_landing, max_files)


def stream_quarantine(
    spark: SparkSession, word_landing: str, pair_landing: str, folders: StreamFolders, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Append every rejected line, with its reason, to the quarantine table as files land."""
    words, pairs = _both_streams(spark, word_landing, pair_landing, max_files)
    rejected = rejected_lines(words, 1).unionByName(rejected_lines(pairs, 2))
    path = folders.table("quarantine")
    _run(rejected.writeStream.format("parquet").option("path", path), folders.checkpoint("quarantine"))
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def stream_typed_rows(
    spark: SparkSession, word_landing: str, pair_landing: str, folders: StreamFolders, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Append parsed word and pair rows to typed tables, and rejected lines to quarantine.

    The Parquet file sink commits each micro-batch in its own log, so readers see every
    record exactly once across restarts. Returns the rows of both typed tables.
    """
    words, pairs = _both_streams(spark, word_landing, pair_landing, max_files)
    words_path, pairs_path = folders.table("words"), folders.table("pairs")
    _run(
        parse_unigram_lines(words).writeStream.format("parquet").option("path", words_path),
        folders.checkpoint("words"),
    )
    _run(
        parse_bigram_lines(pairs).writeStream.format("parquet").option("path", pairs_path),
        folders.checkpoint("pairs"),
    )
    stream_quarantine(spark, word_landing, pair_landing, folders, max_files)
    typed = typed_ngrams(spark.read.parquet(words_path), spark.read.parquet(pairs_path))
    return typed.select(*TYPED_NGRAM_COLUMNS)


# ------------------------------------------------------------------ landing monitor

MONITOR_SCHEMA = "ngram_size int, corpus string, window_start timestamp, files bigint, records bigint, rejected bigint"


def stream_landing_monitor(
    spark: SparkSession, word_landing: str, pair_landing: str, folders: StreamFolders, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Hourly windows of landing time: files, records and rejected records per window."""
    words, pairs = _both_streams(spark, word_landing, pair_landing, max_files)

    def tagged(lines: DataFrame, size: int) -> DataFrame:
        return classify_lines(lines, size).select(
            F.lit(size).alias("ngram_size"), "corpus", "file_name", "landed_at",
            F.col("reason").isNotNull().alias("_bad"),
        )

    rows = tagged(words, 1).unionByName(tagged(pairs, 2))
    hourly = rows.groupBy("ngram_size", "corpus", F.window("landed_at", "1 hour").alias("w")).agg(
        F.collect_set("file_name").alias("_files"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("rejected"),
    )
    out = hourly.select(
        "ngram_size", "corpus", F.col("w.start").alias("window_start"),
        F.size("_files").cast("bigint").alias("files"), "records", "rejected",
    )
    table = ChangelogTable(
        folders.table("landing_monitor"), ["ngram_size", "corpus", "window_start"], MONITOR_SCHEMA
    )
    _run(out.writeStream.outputMode("update").foreachBatch(table.write_batch), folders.checkpoint("landing_monitor"))
    return table.current(spark)


# ------------------------------------------------------------------ live report

COUNTS_SCHEMA = "kind string, corpus string, decade int, a string, b string, c bigint"
REPORT_SCHEMA = (
    "corpus string, decade int, rank int, w1 string, w2 string, c12 bigint, c1 bigint, "
    "c2 bigint, n bigint, llr double"
)


def _count_tables(counts: DataFrame) -> CountTables:
    def kind(k: str) -> DataFrame:
        return counts.where(F.col("kind") == k)

    return CountTables(
        totals=kind("n").select("corpus", "decade", F.col("c").alias("n")),
        word_counts=kind("w").where(F.col("c") > 0).select("corpus", "decade", F.col("a").alias("word"), "c"),
        pair_counts=kind("p").select("corpus", "decade", F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("c").alias("c12")),
    )


class LiveReport:
    """Running counts of words, pairs and N, and the report of every decade they touch."""

    def __init__(self, folders: StreamFolders, k: int = 100):
        self.counts = ChangelogTable(folders.table("counts"), ["kind", "corpus", "decade", "a", "b"], COUNTS_SCHEMA)
        self.report = ChangelogTable(folders.table("report"), ["corpus", "decade"], REPORT_SCHEMA, grouped=True)
        self.k = k

    def update(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        self.counts.write_batch(changed, batch_id)
        # Read the stored batch back: another action on ``changed`` would rerun the
        # stateful aggregate of the micro-batch.
        stored = self.counts.batch_rows(spark, batch_id)
        touched = broadcast_if_small(stored.select("corpus", "decade").distinct())
        # The current sums of the touched decades feed both hot-key tables, both word-count
        # joins and the totals; storing them once resolves the change log once per batch.
        counts = pin(self.counts.current(spark).join(touched, ["corpus", "decade"], "left_semi"))
        report = top_pairs(scored_from_counts(_count_tables(counts)), self.k)
        # One marker row per touched decade, so a decade whose report became empty is
        # still replaced; readers drop the markers.
        markers = touched.select(
            "corpus", "decade", *[F.lit(None).cast(t).alias(c) for c, t in
                                 [("rank", "int"), ("w1", "string"), ("w2", "string"), ("c12", "bigint"),
                                  ("c1", "bigint"), ("c2", "bigint"), ("n", "bigint"), ("llr", "double")]]
        )
        self.report.write_batch(report.select(*REPORT_COLUMNS).unionByName(markers), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        rows = self.report.current(spark)
        return rows.where(F.col("rank").isNotNull()).select(*REPORT_COLUMNS)


def stream_collocations(
    spark: SparkSession,
    word_landing: str,
    pair_landing: str,
    stop_lines_path: str,
    folders: StreamFolders,
    max_files: int = FILES_PER_BATCH,
    k: int = 100,
) -> DataFrame:
    """Keep the top k pairs of every corpus and decade current as word and pair files land.

    One stateful aggregate keeps three kinds of running sums: N (``n``), non-stop word
    counts (``w``) and non-stop pair counts (``p``). After each micro-batch the changed
    sums are stored and the report of every decade they touch is rebuilt from the
    stored sums with the batch operators.
    """
    stop = _stopwords(spark, stop_lines_path)
    words, pairs = _both_streams(spark, word_landing, pair_landing, max_files)
    unigrams = flag_stop_words(parse_unigram_lines(words), stop, "word", "_s")
    bigrams = flag_stop_words(flag_stop_words(parse_bigram_lines(pairs), stop, "w1", "_s1"), stop, "w2", "_s2")
    word_parts = unigrams.select(
        "corpus", decade_of(F.col("year")).alias("decade"), "match_count",
        F.explode(
            F.when(
                ~F.col("_s"),
                F.array(
                    F.struct(F.lit("n").alias("kind"), F.lit("").alias("a")),
                    F.struct(F.lit("w").alias("kind"), F.col("word").alias("a")),
                ),
            ).otherwise(F.array(F.struct(F.lit("n").alias("kind"), F.lit("").alias("a"))))
        ).alias("_k"),
    ).select(F.col("_k.kind").alias("kind"), "corpus", "decade", F.col("_k.a").alias("a"), F.lit("").alias("b"), "match_count")
    pair_parts = bigrams.where(~F.col("_s1") & ~F.col("_s2")).select(
        F.lit("p").alias("kind"), "corpus", decade_of(F.col("year")).alias("decade"),
        F.col("w1").alias("a"), F.col("w2").alias("b"), "match_count",
    )
    sums = (
        word_parts.unionByName(pair_parts)
        .groupBy("kind", "corpus", "decade", "a", "b")
        .agg(F.sum("match_count").alias("c"))
    )
    live = LiveReport(folders, k)
    _run(sums.writeStream.outputMode("update").foreachBatch(live.update), folders.checkpoint("collocations"))
    return live.current(spark)

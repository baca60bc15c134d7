"""Checks of a run and of the landed data: coverage, summaries, skew and ingest quality.

Every figure is a grouped count over rows that are already being read; the per-decade
figures are combined with one small union and aggregate rather than chains of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.functions.text import decade_of
from wordpairs.operators.parse import (
    BAD_COUNT,
    BAD_YEAR,
    NOT_TWO_WORDS,
    TOO_FEW_FIELDS,
    classify_lines,
)
from wordpairs.operators.ranking import GROUP, top_k
from wordpairs.operators.stopwords import flag_stop_words


def _per_decade(df: DataFrame, **aggs) -> DataFrame:
    return df.groupBy(*GROUP).agg(*[expr.alias(name) for name, expr in aggs.items()])


def _combine(parts: list[DataFrame], counts: list[str], keep: list[str] | None = None) -> DataFrame:
    """Union per-decade figures and collapse them to one row per corpus and decade."""
    keep = keep or []
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    aggs += [F.max(c).alias(c) for c in keep]
    return stacked.groupBy(*GROUP).agg(*aggs)


def decade_coverage(unigrams: DataFrame, bigrams: DataFrame, scored: DataFrame) -> DataFrame:
    """Decades with word rows, pair rows or both; n where there are word rows; scored pairs."""
    words = _per_decade(
        unigrams.withColumn("decade", decade_of(F.col("year"))),
        word_rows=F.count(F.lit(1)),
        n=F.sum("match_count"),
    ).withColumn("_has_words", F.lit(True))
    pairs = _per_decade(bigrams.withColumn("decade", decade_of(F.col("year"))), pair_rows=F.count(F.lit(1)))
    scores = _per_decade(scored, scored=F.count(F.lit(1)))
    merged = _combine([words, pairs, scores], ["word_rows", "pair_rows", "scored"], keep=["n", "_has_words"])
    has_lines = (F.col("word_rows") > 0) | (F.col("pair_rows") > 0) | F.col("_has_words").isNotNull()
    return merged.where(has_lines).select("corpus", "decade", "word_rows", "pair_rows", "n", "scored")


def decade_summary(
    totals: DataFrame,
    word_counts: DataFrame,
    pair_counts: DataFrame,
    scored: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """One row per decade with a total: n, words, pairs, scored, NULL scores and reported."""
    parts = [
        totals.select(*GROUP, "n", F.lit(True).alias("_has_total")),
        _per_decade(word_counts, words=F.count(F.lit(1))),
        _per_decade(pair_counts, pairs=F.count(F.lit(1))),
        _per_decade(
            scored,
            scored=F.count(F.lit(1)),
            null_scores=F.count(F.when(F.col("llr").isNull(), F.lit(1))),
        ),
        _per_decade(report, reported=F.count(F.lit(1))),
    ]
    counts = ["words", "pairs", "scored", "null_scores", "reported"]
    merged = _combine(parts, counts, keep=["n", "_has_total"])
    return merged.where(F.col("_has_total").isNotNull()).select("corpus", "decade", "n", *counts)


def stop_filter_reduction(unigrams: DataFrame, bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Parsed word and pair rows per decade, and how many of each survive the stop filter."""
    words = flag_stop_words(unigrams, stopwords, "word", "_s").withColumn("decade", decade_of(F.col("year")))
    pairs = flag_stop_words(bigrams, stopwords, "w1", "_s1")
    pairs = flag_stop_words(pairs, stopwords, "w2", "_s2").withColumn("decade", decade_of(F.col("year")))
    w = _per_decade(
        words,
        word_rows=F.count(F.lit(1)),
        word_rows_kept=F.count(F.when(~F.col("_s"), F.lit(1))),
    )
    p = _per_decade(
        pairs,
        pair_rows=F.count(F.lit(1)),
        pair_rows_kept=F.count(F.when(~F.col("_s1") & ~F.col("_s2"), F.lit(1))),
    )
    counts = ["word_rows", "word_rows_kept", "pair_rows", "pair_rows_kept"]
    return _combine([w, p], counts).select("corpus", "decade", *counts)


def join_key_skew_profile(pair_counts: DataFrame, k: int = 10) -> DataFrame:
    """Per corpus and decade, the k first words with the most distinct pairs."""
    per_word = pair_counts.groupBy("corpus", "decade", F.col("w1").alias("word")).agg(
        F.count(F.lit(1)).alias("pairs")
    )
    ranked = top_k(per_word, GROUP, [F.col("pairs").desc(), F.col("word")], k)
    return ranked.select("corpus", "decade", "rank", "word", "pairs")


def ingest_quality_by_file(word_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Per landed file: records read, kept, and rejected by reason, with the last landing time."""

    def per_file(lines: DataFrame, size: int) -> DataFrame:
        reason = F.col("reason")
        return (
            classify_lines(lines, size)
            .groupBy(F.lit(size).alias("ngram_size"), "file_name")
            .agg(
                F.min("corpus").alias("corpus"),
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(reason.isNull(), F.lit(1))).alias("kept"),
                F.count(F.when(reason == TOO_FEW_FIELDS, F.lit(1))).alias("short"),
                F.count(F.when(reason == NOT_TWO_WORDS, F.lit(1))).alias("wrong_words"),
                F.count(F.when(reason.isin(BAD_YEAR, BAD_COUNT), F.lit(1))).alias("bad_number"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )

    return per_file(word_lines, 1).unionByName(per_file(pair_lines, 2))


def repeated_record_audit(word_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Raw lines that occur in two or more rows of a table and corpus.

    Three plain aggregates instead of two distinct counts: by record identity, then by
    file, then by line. Each level sums the one below, so a line repeated in a third of
    all rows still collapses map-side at every level.
    """
    rows = word_lines.select(F.lit(1).alias("ngram_size"), "corpus", "file_name", "rec_key", "landed_at", "line")
    rows = rows.unionByName(
        pair_lines.select(F.lit(2).alias("ngram_size"), "corpus", "file_name", "rec_key", "landed_at", "line")
    )
    line_key = ["ngram_size", "corpus", "line"]
    by_record = rows.groupBy(*line_key, "file_name", "rec_key", "landed_at").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    by_file = by_record.groupBy(*line_key, "file_name").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_records")
    )
    by_line = by_file.groupBy(*line_key).agg(
        F.sum("_rows").alias("occurrences"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_records").alias("_records"),
    )
    return by_line.where(F.col("occurrences") >= 2).select(
        *line_key,
        F.col("occurrences").cast("bigint").alias("occurrences"),
        "files",
        (F.col("occurrences") - F.col("_records")).cast("bigint").alias("exact_copies"),
    )

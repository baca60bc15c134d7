"""Roll yearly counts up to decades: corpus size N, word counts c and pair counts c12.

Every sum is a two-phase aggregate, partial before the shuffle and final after it, so a
hot word or pair costs one row per map task rather than one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.functions.text import decade_of


def assign_decades(unigrams: DataFrame) -> DataFrame:
    """Word rows with their decade: (corpus, word, year, decade, match_count)."""
    return unigrams.select(
        "corpus", "word", "year", decade_of(F.col("year")).alias("decade"), "match_count"
    )


def with_decade(df: DataFrame) -> DataFrame:
    """Any rows with a ``year`` column, plus ``decade``."""
    return df.withColumn("decade", decade_of(F.col("year")))


def decade_totals(unigrams: DataFrame) -> DataFrame:
    """N per corpus and decade: all word counts, stop words, zeros and repeats included."""
    return (
        with_decade(unigrams)
        .groupBy("corpus", "decade")
        .agg(F.sum("match_count").alias("n"))
    )


def yearly_totals(unigrams: DataFrame) -> DataFrame:
    """The sum of all word counts per corpus and year."""
    return unigrams.groupBy("corpus", "year").agg(F.sum("match_count").alias("n"))


def decade_word_counts(unigrams_without_stop: DataFrame) -> DataFrame:
    """c per corpus, decade and word, kept only when the decade sum is above 0."""
    return (
        with_decade(unigrams_without_stop)
        .groupBy("corpus", "decade", "word")
        .agg(F.sum("match_count").alias("c"))
        .where(F.col("c") > 0)
    )


def decade_pair_counts(bigrams_without_stop: DataFrame) -> DataFrame:
    """c12 per corpus, decade and ordered pair; zero and negative sums are kept."""
    return (
        with_decade(bigrams_without_stop)
        .groupBy("corpus", "decade", "w1", "w2")
        .agg(F.sum("match_count").alias("c12"))
    )


def decade_sums(unigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """N and the non-stop word counts of every decade from one pass over the word rows.

    Every word row adds its count to N of its decade (kind ``n``); a row whose word is
    not a stop word also adds it to that word's count (kind ``w``). Stop words are
    flagged by a lookup against the stop set before anything is summed, so they never
    reach a word count, while N keeps them. Columns: kind, corpus, decade, word, c.
    """
    from wordpairs.operators.stopwords import flag_stop_words

    flagged = flag_stop_words(unigrams, stopwords, "word", "_stop")
    n_part = F.struct(F.lit("n").alias("kind"), F.lit("").alias("word"))
    w_part = F.struct(F.lit("w").alias("kind"), F.col("word").alias("word"))
    parts = F.when(F.col("_stop"), F.array(n_part)).otherwise(F.array(n_part, w_part))
    return (
        flagged.select("corpus", decade_of(F.col("year")).alias("decade"), "match_count", F.explode(parts).alias("_p"))
        .groupBy(F.col("_p.kind").alias("kind"), "corpus", "decade", F.col("_p.word").alias("word"))
        .agg(F.sum("match_count").alias("c"))
    )


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """decade_totals from the rows of ``decade_sums``."""
    return sums.where(F.col("kind") == "n").select("corpus", "decade", F.col("c").alias("n"))


def word_counts_from_sums(sums: DataFrame) -> DataFrame:
    """decade_word_counts from the rows of ``decade_sums``: positive sums only."""
    return sums.where((F.col("kind") == "w") & (F.col("c") > 0)).select("corpus", "decade", "word", "c")

"""Word frequencies per decade, normalised by corpus size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordpairs.functions.score import attracts, llr, rounded_score
from wordpairs.operators.ranking import GROUP, top_k
from wordpairs.session import broadcast_if_small


def _with_total(word_counts: DataFrame, totals: DataFrame) -> DataFrame:
    side = broadcast_if_small(
        totals.select(F.col("corpus").alias("_tc"), F.col("decade").alias("_td"), "n")
    )
    on = (F.col("corpus") == F.col("_tc")) & (F.col("decade") == F.col("_td"))
    return word_counts.join(side, on, "inner").withColumn(
        "per_million", F.try_divide(F.col("c").cast("double") * F.lit(1000000), F.col("n"))
    )


def word_relative_frequency(word_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every counted word with n of its decade and its frequency per million words."""
    return _with_total(word_counts, totals).select("corpus", "decade", "word", "c", "n", "per_million")


def top_words(word_counts: DataFrame, totals: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent counted words of each corpus and decade, by c then word."""
    first = top_k(word_counts, GROUP, [F.col("c").desc(), F.col("word")], k)
    return _with_total(first, totals).select("corpus", "decade", "rank", "word", "c", "per_million")


def decade_keywords(word_counts: DataFrame, totals: DataFrame, k: int = 100) -> DataFrame:
    """The k words most typical of each decade, by how far they exceed their usual frequency.

    A word takes part where it is more frequent in the decade than in the whole corpus. Its
    score is the log-likelihood ratio of the word and the decade, lower being more typical; words
    without a defined score are left out. ``c_all`` and ``n_all`` are sums over all decades. A
    corpus of one decade has no such words. A word has one row per decade, so its sum over all
    of them is taken in a window that no frequent word can make large.
    """
    over_all = Window.partitionBy("corpus", "word")
    counts = word_counts.withColumn("c_all", F.sum("c").over(over_all))
    sums = totals.withColumn("n_all", F.sum("n").over(Window.partitionBy("corpus")))
    side = broadcast_if_small(sums.select(F.col("corpus").alias("_tc"), F.col("decade").alias("_td"), "n", "n_all"))
    both = counts.join(side, (F.col("corpus") == F.col("_tc")) & (F.col("decade") == F.col("_td")))
    c, c_all, n, n_all = (F.col(name) for name in ("c", "c_all", "n", "n_all"))
    typical = both.where(attracts(c, n, c_all, n_all)).withColumn("llr", rounded_score(llr(c, n, c_all, n_all)))
    first = top_k(typical.where("llr is not null"), GROUP, [F.col("llr"), F.col("word")], k)
    return first.select("corpus", "decade", "rank", "word", "c", "c_all", "n", "n_all", "llr")

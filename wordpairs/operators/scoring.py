"""Score pairs by log-likelihood ratio and describe each pair's 2x2 table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.functions.score import attracts, llr
from wordpairs.schemas import SCORED_COLUMNS


def score_pairs_llr(pairs: DataFrame) -> DataFrame:
    """Rows with c12, c1, c2 and n plus ``llr``; rows with an undefined score keep NULL."""
    score = llr(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    return pairs.withColumn("llr", score).select(*SCORED_COLUMNS)


def contingency_tables(scored: DataFrame) -> DataFrame:
    """Each scored pair's 2x2 table, G-squared = -2 * llr, and whether the words attract.

    k11 counts w1 followed by w2, k12 w1 followed by another word, k21 another word
    followed by w2 and k22 the rest. Inconsistent counts can make cells negative.
    """
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    return scored.select(
        "corpus",
        "decade",
        "w1",
        "w2",
        c12.alias("k11"),
        (c1 - c12).alias("k12"),
        (c2 - c12).alias("k21"),
        (n - c1 - c2 + c12).alias("k22"),
        (F.lit(-2.0) * F.col("llr")).alias("g2"),
        attracts(c12, c1, c2, n).alias("attracted"),
    )


def invalid_score_pairs(scored: DataFrame) -> DataFrame:
    """Pairs with an undefined score and the first inconsistency among their counts."""
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    reason = (
        F.when(c12 < 0, F.lit("negative_pair_count"))
        .when(c12 > c1, F.lit("pair_above_first"))
        .when(c12 > c2, F.lit("pair_above_second"))
        .when(c1 >= n, F.lit("first_is_all"))
        .when(c2 - c12 > n - c1, F.lit("rest_above_rest"))
        .otherwise(F.lit("other"))
    )
    return scored.where(F.col("llr").isNull()).select(
        "corpus", "decade", "w1", "w2", "c12", "c1", "c2", "n", reason.alias("reason")
    )

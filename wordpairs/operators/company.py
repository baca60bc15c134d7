"""The company that words keep: their neighbours, and how these change over time.

A pair that is scored as attracting gives its first word a right neighbour and its second
word a left neighbour, both weighted by the strength of the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.functions.score import attracts, rounded_score


def neighbour_pairs(scored: DataFrame) -> DataFrame:
    """(corpus, decade, w1, w2, weight) of the pairs that occur more often than chance."""
    attracting = attracts(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    return scored.where(attracting & (rounded_score(F.col("llr")) < 0)).select(
        "corpus", "decade", "w1", "w2", (-F.col("llr")).alias("weight")
    )


def company_change(scored: DataFrame) -> DataFrame:
    """How alike each word's neighbours are to those it had ten years before.

    One row per corpus, decade and word with neighbours in both decades. ``similarity`` is the
    cosine of the two weight vectors: 0 exactly when no neighbour is ``shared``, 1 when the
    neighbours and their proportions are the same.

    The weights of two decades meet on the pair, not on the word, so a word with very many
    neighbours is never gathered in one task: what each pair adds to the sums of its two words
    is added up in partial sums.
    """
    pairs = neighbour_pairs(scored)
    # Each pair counts in its own decade, and as the past of the next.
    seen = pairs.select(
        "corpus", "w1", "w2",
        F.inline(F.array(
            F.struct(F.col("decade"), F.col("weight").alias("now"), F.lit(None).cast("double").alias("then")),
            F.struct((F.col("decade") + 10).alias("decade"), F.lit(None).cast("double").alias("now"), F.col("weight").alias("then")),
        )),
    )
    met = seen.groupBy("corpus", "decade", "w1", "w2").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    sums = (
        met.select("corpus", "decade", F.explode(F.array("w1", "w2")).alias("word"), "now", "then")
        .groupBy("corpus", "decade", "word")
        .agg(
            F.count("now").alias("neighbours"),
            F.count("then").alias("previous"),
            F.count(F.col("now") * F.col("then")).alias("shared"),
            F.sum(F.col("now") * F.col("then")).alias("_dot"),
            F.sum(F.col("now") * F.col("now")).alias("_now"),
            F.sum(F.col("then") * F.col("then")).alias("_then"),
        )
        .where((F.col("neighbours") > 0) & (F.col("previous") > 0))
    )
    cosine = F.least(F.lit(1.0), F.coalesce("_dot", F.lit(0.0)) / F.sqrt("_now") / F.sqrt("_then"))
    return sums.select(
        "corpus", "decade", "word", "neighbours", "previous", "shared", cosine.alias("similarity")
    )

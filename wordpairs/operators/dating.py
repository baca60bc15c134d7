"""Estimate when a text was written from how common its words were in each decade."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordpairs.operators.joins import skew_safe_lookup
from wordpairs.session import broadcast_if_small, pin

# The corpus whose counts date texts of a language.
CORPUS_OF_LANG = {"en": "eng", "he": "heb"}


def plain_words(text: Column) -> Column:
    """Array of the longest runs of letters, marks and numbers."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_trends(decade_words: DataFrame) -> DataFrame:
    """(corpus, word, trend): how typical each word is of the decades in which it occurs.

    ``decade_words`` holds (corpus, decade, word, c) with positive counts, stop words
    included. ``trend`` is an array of (decade, gain), where gain is ln(1 + r) and r the word's
    frequency in the decade over its frequency in the whole corpus.
    """
    totals = decade_words.groupBy("corpus", "decade").agg(F.sum("c").alias("n"))
    totals = totals.withColumn("n_all", F.sum("n").over(Window.partitionBy("corpus")))
    side = broadcast_if_small(totals.select(F.col("corpus").alias("_tc"), F.col("decade").alias("_td"), "n", "n_all"))
    # A word has at most one row per decade, so its window stays small.
    counts = decade_words.withColumn("c_all", F.sum("c").over(Window.partitionBy("corpus", "word")))
    rated = counts.join(side, (F.col("corpus") == F.col("_tc")) & (F.col("decade") == F.col("_td")))
    gain = F.log1p((F.col("c") / F.col("n")) / (F.col("c_all") / F.col("n_all")))
    return rated.groupBy("corpus", "word").agg(F.collect_list(F.struct("decade", gain.alias("gain"))).alias("trend"))


def date_texts(
    texts: DataFrame, decade_words: DataFrame, corpus_of_lang: Mapping[str, str] = CORPUS_OF_LANG
) -> DataFrame:
    """(doc_id, decade, score, known_tokens): the decade whose words a text resembles most.

    ``texts`` holds doc_id (unique), lang and text. The score of a decade is the mean of
    ln((1 + r) / 2) over the text's known words, repeats included, where r is 0 for words the
    decade lacks; 0 means a text typical of no decade. Scores are compared at 9 decimals, and
    the earliest of equal decades wins. Texts that are null or empty, or whose language has no
    corpus, have no known words and no decade.

    A decade that lacks every word of a text can never win, so only decades in which a word
    occurs are added up. Each text sends its distinct words once to meet their trends, and
    frequent words are split over several tasks.
    """
    corpus = F.create_map(*[F.lit(v) for pair in corpus_of_lang.items() for v in pair])
    words = texts.select("doc_id", F.try_element_at(corpus, F.col("lang")).alias("corpus"), "text").where("corpus is not null")
    uses = pin(
        words.select("doc_id", "corpus", F.explode(plain_words(F.col("text"))).alias("word"))
        .groupBy("doc_id", "corpus", "word").agg(F.count("*").alias("uses"))
    )
    trends = word_trends(decade_words).select(F.col("corpus").alias("_lc"), F.col("word").alias("_lw"), "trend")
    known = skew_safe_lookup(uses, trends, ["corpus", "word"], ["_lc", "_lw"], ["doc_id"])
    # Trends travel to their text as arrays; its decades are then added up where they arrive.
    gathered = known.select("doc_id", "uses", "trend").repartition("doc_id")
    # The decade null stands for the number of known words.
    count = F.array(F.struct(F.lit(None).cast("int").alias("decade"), F.lit(1.0).alias("gain")))
    sums = gathered.select("doc_id", "uses", F.inline(F.concat("trend", count))).groupBy("doc_id", "decade").agg(
        F.sum(F.col("uses") * F.col("gain")).alias("gain")
    )
    tokens = F.max(F.when(F.col("decade").isNull(), F.col("gain"))).over(Window.partitionBy("doc_id"))
    scores = sums.withColumn("known_tokens", tokens).where("decade is not null").withColumn(
        "score", F.col("gain") / F.col("known_tokens") - F.ln(F.lit(2.0))
    )
    best = scores.groupBy("doc_id").agg(
        F.min(F.struct((-F.round("score", 9)).alias("order"), "decade", "score", "known_tokens")).alias("best")
    )
    return texts.select("doc_id").join(best, "doc_id", "left").select(
        "doc_id", "best.decade", "best.score", F.coalesce(F.col("best.known_tokens").cast("long"), F.lit(0)).alias("known_tokens")
    )

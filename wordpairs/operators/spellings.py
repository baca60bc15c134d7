"""Words whose counts are split over several spellings.

Words compare exactly everywhere else, so ``The`` escapes a stop list that holds ``the``,
and a word in composed and decomposed letters is counted twice. This is where such cases
are found.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_form(word: str) -> str:
    """The word in lower case, without accents, vowel points and other nonspacing marks."""
    letters = unicodedata.normalize("NFD", word)
    return "".join(c for c in letters if unicodedata.category(c) != "Mn").lower()


def _form(word: Column) -> Column:
    """``plain_form`` as a column; only words beyond ASCII pass through Python."""

    @F.arrow_udf("string")
    def forms(words: pa.Array) -> pa.Array:
        return pa.array([None if w is None else plain_form(w) for w in words.to_pylist()], pa.string())

    wide = F.octet_length(word) > F.length(word)
    return F.coalesce(forms(F.when(wide, word)), F.lower(word))


def split_spellings(unigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(corpus, form, word, c, share, escapes) of words that share their form with others.

    ``c`` is the word's count over all years, stop words included; words without a positive
    count take no part. ``share`` is its part of the counts of all spellings of the form.
    ``escapes`` marks words that are no stop words although another spelling of them is;
    these are listed even if no other spelling occurs in the corpus.

    Counts are summed before forms are computed, so Python sees each word once.
    """
    counts = unigrams.groupBy("corpus", "word").agg(F.sum("match_count").alias("c")).where("c > 0")
    stops = stopwords.select(F.col("word").alias("_stop"))
    stop_forms = stopwords.select(_form(F.col("word")).alias("_stop_form")).distinct()
    spelled = (
        counts.withColumn("form", _form(F.col("word")))
        .join(stops, F.col("word") == F.col("_stop"), "left")
        .join(stop_forms, F.col("form") == F.col("_stop_form"), "left")
        .withColumn("escapes", F.col("_stop").isNull() & F.col("_stop_form").isNotNull())
    )
    # One row per distinct spelling, so a frequent word does not make its window large.
    same = Window.partitionBy("corpus", "form")
    return (
        spelled.withColumns({"_spellings": F.count("*").over(same), "_all": F.sum("c").over(same)})
        .where((F.col("_spellings") > 1) | F.col("escapes"))
        .select("corpus", "form", "word", "c", (F.col("c") / F.col("_all")).alias("share"), "escapes")
    )

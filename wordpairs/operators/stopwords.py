"""The stop-word set and the filters that remove stop words before counting.

Matching is exact: case-sensitive and without Unicode normalisation, so ``the`` is a
stop word while ``The`` is not. Both lists apply to both corpora.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.functions.text import strip_control


def load_stopwords(stop_lines: DataFrame) -> DataFrame:
    """Distinct union of all list lines, each stripped of edge characters <= U+0020.

    A blank line gives the empty string, which is an entry; a byte order mark or a
    no-break space stays part of its entry.
    """
    return stop_lines.select(strip_control(F.col("line")).alias("word")).distinct()


def stop_side(stopwords: DataFrame) -> DataFrame:
    """The stop set as the small side of the stop-word joins.

    No hint is added: the planner broadcasts a side whose estimated size is below
    ``spark.sql.autoBroadcastJoinThreshold``, as a list file is, and adaptive execution
    checks the real size again; a stop set beyond that is joined by shuffle instead.
    """
    return stopwords.select("word")


def drop_stop_unigrams(unigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Word rows whose word is not a stop word; columns and repeats unchanged."""
    stop = stopwords.select(F.col("word").alias("_stop"))
    return unigrams.join(stop, F.col("word") == F.col("_stop"), "left_anti")


def drop_stop_bigrams(bigrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Pair rows in which neither word is a stop word; columns and repeats unchanged."""
    first = stopwords.select(F.col("word").alias("_stop1"))
    second = stopwords.select(F.col("word").alias("_stop2"))
    kept = bigrams.join(first, F.col("w1") == F.col("_stop1"), "left_anti")
    return kept.join(second, F.col("w2") == F.col("_stop2"), "left_anti")


def flag_stop_words(df: DataFrame, stopwords: DataFrame, word_col: str, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` that is true when ``word_col`` is a stop word."""
    key, mark = f"_stop_{flag}", f"_mark_{flag}"
    stop = stopwords.select(F.col("word").alias(key), F.lit(True).alias(mark))
    joined = df.join(stop, F.col(word_col) == F.col(key), "left")
    return joined.withColumn(flag, F.coalesce(F.col(mark), F.lit(False))).drop(key, mark)

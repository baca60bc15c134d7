"""What later files change in a report that is already published."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.operators.parse import parse_bigram_lines, parse_unigram_lines
from wordpairs.plans.collocations import collocations
from wordpairs.session import pin

# Marks before the name of a corpus: lines known when the report was published, and all lines.
PUBLISHED, CURRENT = "<", ">"


def _marked(lines: DataFrame, published_at: Column) -> DataFrame:
    known = F.when(F.col("landed_at") < published_at, F.lit(PUBLISHED)).otherwise(F.lit(CURRENT))
    return lines.withColumn("corpus", F.concat(known, "corpus"))


def _in_versions(rows: DataFrame) -> DataFrame:
    """Each parsed row in the versions that know it: the current one, and perhaps the published."""
    name = F.substring("corpus", 2, 2**31 - 1)
    current = F.concat(F.lit(CURRENT), name)
    versions = F.when(F.col("corpus").startswith(PUBLISHED), F.array("corpus", current)).otherwise(F.array(current))
    return rows.select(F.explode(versions).alias("corpus"), *[c for c in rows.columns if c != "corpus"])


def late_file_errata(
    word_lines: DataFrame, pair_lines: DataFrame, stopwords: DataFrame, published_at: datetime.datetime, k: int = 100
) -> DataFrame:
    """Every place of the report that differs between publication and now.

    (corpus, decade, w1, w2, old_rank, new_rank, change), ``change`` being ``entered``, ``left``
    or ``moved``. The published report knows the files that landed before ``published_at``,
    which is taken as UTC without a time zone. Both versions are counted, joined and ranked
    side by side as if they were corpora of their own, so every line is read and parsed once.
    """
    if published_at.tzinfo is None:
        published_at = published_at.replace(tzinfo=datetime.timezone.utc)
    moment = F.timestamp_micros(F.lit(round(published_at.timestamp() * 1_000_000)))
    reports = pin(
        collocations(
            _in_versions(parse_unigram_lines(_marked(word_lines, moment))),
            _in_versions(parse_bigram_lines(_marked(pair_lines, moment))),
            stopwords,
            k,
        ).select("corpus", "decade", "w1", "w2", "rank")
    )
    places = reports.groupBy(F.substring("corpus", 2, 2**31 - 1).alias("corpus"), "decade", "w1", "w2").agg(
        F.max(F.when(F.col("corpus").startswith(PUBLISHED), F.col("rank"))).alias("old_rank"),
        F.max(F.when(F.col("corpus").startswith(CURRENT), F.col("rank"))).alias("new_rank"),
    )
    change = (
        F.when(F.col("old_rank").isNull(), "entered").when(F.col("new_rank").isNull(), "left").otherwise("moved")
    )
    return places.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).withColumn("change", change)

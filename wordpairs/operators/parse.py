"""Parsing raw count lines into typed rows, with a reason for every rejected line.

A word line is ``word TAB year TAB match_count [TAB ...]`` and a pair line is
``w1 SPACE w2 TAB year TAB match_count [TAB ...]``. Trailing empty fields do not count,
fields after the third are ignored, and year and count must be plain signed ASCII
integers within 32 and 64 bits. Words are kept exactly as written.

Two policies handle a malformed number: ``"drop"`` skips the line, ``"fail"`` makes the
job raise with the offending line in the message. Lines with too few fields, and pair
lines without exactly two words, are always dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.functions.text import (
    has_three_fields,
    space_words,
    strict_int,
    strict_long,
    tab_fields,
)
from wordpairs.schemas import (
    BIGRAM_COLUMNS,
    QUARANTINE_COLUMNS,
    TYPED_NGRAM_COLUMNS,
    UNIGRAM_COLUMNS,
)

TOO_FEW_FIELDS = "too_few_fields"
NOT_TWO_WORDS = "not_two_words"
BAD_YEAR = "bad_year"
BAD_COUNT = "bad_count"
POLICIES = ("drop", "fail")


def _check_policy(on_error: str) -> None:
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}, got {on_error!r}")


def classify_lines(lines: DataFrame, ngram_size: int) -> DataFrame:
    """Every input row with its parsed fields and ``reason`` (NULL for a good line).

    The fields are built once per line inside a one-element ``inline``. Without that
    barrier the optimizer copies the parsing expressions into every filter and
    projection that reads them, and each line is split and checked several times.
    """
    split = lines.withColumn("_f", tab_fields(F.col("line")))
    f = F.col("_f")
    year = strict_int(F.get(f, 1))
    count = strict_long(F.get(f, 2))
    reason = F.when(~has_three_fields(f), F.lit(TOO_FEW_FIELDS))
    if ngram_size == 1:
        words = [F.get(f, 0).alias("word")]
    else:
        split = split.withColumn("_w", space_words(F.get(f, 0)))
        words = [F.get(F.col("_w"), 0).alias("w1"), F.get(F.col("_w"), 1).alias("w2")]
        reason = reason.when(F.size("_w") != 2, F.lit(NOT_TWO_WORDS))
    reason = reason.when(year.isNull(), F.lit(BAD_YEAR)).when(count.isNull(), F.lit(BAD_COUNT))
    record = F.struct(*words, year.alias("year"), count.alias("match_count"), reason.alias("reason"))
    # The input columns stay outside the generator, so unused ones are still pruned
    # from the scan.
    return split.select(*[F.col(c) for c in lines.columns], F.inline(F.array(record)))


def _keep_condition(on_error: str, kind: str) -> Column:
    """Filter condition for good lines; under ``"fail"`` it raises on a malformed number.

    One expression holds both tests, so the optimizer can neither prune the check nor
    evaluate the good-line test first and skip it.
    """
    _check_policy(on_error)
    keep = F.col("reason").isNull()
    if on_error == "drop":
        return keep
    message = F.concat(F.lit(f"malformed number in {kind} line: "), F.col("line"))
    return F.when(is_bad_number(F.col("reason")), F.raise_error(message)).otherwise(keep)


def parse_unigram_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed word rows (corpus, file_name, rec_key, word, year, match_count)."""
    keep = _keep_condition(on_error, "word")
    return classify_lines(lines, 1).where(keep).select(*UNIGRAM_COLUMNS)


def parse_bigram_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed pair rows (corpus, file_name, rec_key, w1, w2, year, match_count)."""
    keep = _keep_condition(on_error, "pair")
    return classify_lines(lines, 2).where(keep).select(*BIGRAM_COLUMNS)


def rejected_lines(lines: DataFrame, ngram_size: int) -> DataFrame:
    """The rows that parsing drops, unchanged, with the first reason that applies."""
    return (
        classify_lines(lines, ngram_size)
        .where(F.col("reason").isNotNull())
        .withColumn("ngram_size", F.lit(ngram_size))
        .select(*QUARANTINE_COLUMNS)
    )


def quarantine_bad_lines(word_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Rejected rows of both count tables: (ngram_size, corpus, file_name, rec_key, line, reason)."""
    return rejected_lines(word_lines, 1).unionByName(rejected_lines(pair_lines, 2))


def typed_ngrams(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Word and pair rows in one shape: a word sits in w1 with w2 NULL and ngram_size 1."""
    words = unigrams.select(
        "corpus",
        F.lit(1).alias("ngram_size"),
        F.col("word").alias("w1"),
        F.lit(None).cast("string").alias("w2"),
        "year",
        "match_count",
    )
    pairs = bigrams.select("corpus", F.lit(2).alias("ngram_size"), "w1", "w2", "year", "match_count")
    return words.select(*TYPED_NGRAM_COLUMNS).unionByName(pairs.select(*TYPED_NGRAM_COLUMNS))


def parse_lines_fail_policy(word_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Both tables parsed under the strict policy, as typed rows; raises on a bad number."""
    return typed_ngrams(
        parse_unigram_lines(word_lines, on_error="fail"),
        parse_bigram_lines(pair_lines, on_error="fail"),
    )


def split_typed_ngrams(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inverse of typed_ngrams: (unigrams, bigrams) with corpus, words, year and count."""
    unigrams = typed.where(F.col("ngram_size") == 1).select(
        "corpus", F.col("w1").alias("word"), "year", "match_count"
    )
    bigrams = typed.where(F.col("ngram_size") == 2).select("corpus", "w1", "w2", "year", "match_count")
    return unigrams, bigrams


def is_bad_number(reason: Column) -> Column:
    return reason.isin(BAD_YEAR, BAD_COUNT)

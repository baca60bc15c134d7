"""Parse the raw count lines once into typed Parquet tables for repeated runs.

Three tables are written under one folder: ``words`` and ``pairs`` with the parsed rows,
and ``quarantine`` with every rejected line and its reason. Later runs read the typed
tables directly and skip parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordpairs.operators.parse import (
    parse_bigram_lines,
    parse_unigram_lines,
    quarantine_bad_lines,
    split_typed_ngrams,
    typed_ngrams,
)
from wordpairs.schemas import TYPED_NGRAM_COLUMNS


@dataclass(frozen=True)
class TypedTables:
    words: str
    pairs: str
    quarantine: str

    @classmethod
    def under(cls, folder: str) -> "TypedTables":
        base = folder.rstrip("/")
        return cls(f"{base}/words", f"{base}/pairs", f"{base}/quarantine")


def ingest_to_parquet(word_lines: DataFrame, pair_lines: DataFrame, folder: str) -> TypedTables:
    """Write the typed word, pair and quarantine tables under a new ``folder``."""
    tables = TypedTables.under(folder)
    parse_unigram_lines(word_lines).write.parquet(tables.words)
    parse_bigram_lines(pair_lines).write.parquet(tables.pairs)
    quarantine_bad_lines(word_lines, pair_lines).write.parquet(tables.quarantine)
    return tables


def read_typed(spark: SparkSession, tables: TypedTables) -> tuple[DataFrame, DataFrame]:
    """(unigrams, bigrams) from the typed tables, ready for the counting operators."""
    return spark.read.parquet(tables.words), spark.read.parquet(tables.pairs)


def typed_rows(spark: SparkSession, tables: TypedTables) -> DataFrame:
    """Everything written to the typed tables, as (corpus, ngram_size, w1, w2, year, match_count)."""
    unigrams, bigrams = read_typed(spark, tables)
    return typed_ngrams(unigrams, bigrams).select(*TYPED_NGRAM_COLUMNS)


__all__ = ["TypedTables", "ingest_to_parquet", "read_typed", "split_typed_ngrams", "typed_rows"]

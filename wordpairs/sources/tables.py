"""Readers for the landed tables: raw n-gram count records and raw stop-word list lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.schemas import GRAM_LINES_SCHEMA, STOP_LINES_SCHEMA

WORD_LINES = "gram1_lines"
PAIR_LINES = "gram2_lines"
STOP_LINES = "stop_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_gram_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw count records (file_name, corpus, rec_key, landed_at, line) from Parquet."""
    return spark.read.schema(GRAM_LINES_SCHEMA).parquet(path)


def read_stop_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw stop-word list lines (list_name, line_no, line) from Parquet."""
    return spark.read.schema(STOP_LINES_SCHEMA).parquet(path)


def word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_gram_lines(spark, table_path(tables_dir, WORD_LINES))


def pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_gram_lines(spark, table_path(tables_dir, PAIR_LINES))


def stop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stop_lines(spark, table_path(tables_dir, STOP_LINES))


def scan_ngram_lines(word_rows: DataFrame, pair_rows: DataFrame) -> DataFrame:
    """Every raw record of both count tables as a plain line, the record key dropped.

    Nothing is filtered: empty, malformed and repeated lines all stay.
    """
    cols = ["ngram_size", "corpus", "file_name", "line"]
    words = word_rows.select(F.lit(1).alias("ngram_size"), "corpus", "file_name", "line")
    pairs = pair_rows.select(F.lit(2).alias("ngram_size"), "corpus", "file_name", "line")
    return words.select(*cols).unionByName(pairs.select(*cols))

"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it
kept. Between stages the documents are stored as Parquet and read back, so a stopped stage
never repeats an earlier one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.llm import bpe, lines, neardup, packing, pii, quality
from wordpairs.llm.stored import stored

TOKENIZER_FILE = "byte_bpe_50k.json"


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and, where there is such a column, its new length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if (
        "n_chars" in docs.columns
    ) else changed


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, trained on ``labels``, rejects."""
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.KEEP_SCORE)


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that stand on a large share of their source's documents."""
    cleaned = lines.drop_boilerplate(docs, "source", "text")
    return _with_text(cleaned, F.col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate class."""
    classes = neardup.near_duplicates(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return _with_text(docs, pii.redact(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(docs, bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("quality", keep_good_texts),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

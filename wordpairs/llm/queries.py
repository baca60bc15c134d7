"""The operators applied to a folder of tables, one function per query.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.llm import (
    bpe, fingerprints, licenses, lines, neardup, packing, phrases, pii, quality, substrings, vectors, whitening,
)
from wordpairs.llm.stored import stored

TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids never takes part in training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")

    def held_out(ids: DataFrame):
        return F.crc32(ids["doc_id"].cast("string")) % 4 == 2

    model = quality.train(docs, labels.where(~held_out(labels)))
    scored = docs.select("doc_id", held_out(docs).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents carry license notices, and which."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", licenses.license_matches(docs).alias("found")).select("doc_id", "found.*")
    base = F.filter("matches", lambda m: m.phrase)

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda m: m.first_word)).alias("first_word"),
        F.array_max(F.transform(base, lambda m: m.first_word)).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m.containment)), F.lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), _tokenizer())
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it."""
    compared = fingerprints.fingerprint_edits(_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that documents with smaller ids already hold."""
    cleaned = substrings.remove_repeated(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    spec = _tokenizer()
    encoded = _table(spark, tables_dir, "documents").select(
        "doc_id", bpe.encode_text(F.coalesce("text", F.lit("")), spec).alias("ids")
    )
    decoded = encoded.withColumn("decoded", bpe.decode_ids(F.col("ids"), spec))
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document; a document alone is its own class."""
    docs = _table(spark, tables_dir, "documents")
    classes = neardup.near_duplicates(docs)
    return docs.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("class_id", "doc_id")).alias("kept"),
    )


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable text of every page without the boilerplate lines of its host."""
    # Markup is taken off once; the lines are then read from the stored texts.
    pages = stored(_table(spark, tables_dir, "pages").select(
        "page_id", F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"), lines.html_text(F.col("html")).alias("text")
    ), "page-texts")
    cleaned = lines.drop_boilerplate(pages.withColumn("n_lines", F.size(lines.text_lines(F.col("text")))), "host", "text")
    return cleaned.select(
        "page_id", "host", "n_lines", F.size(lines.text_lines(F.col("text"))).alias("n_kept"), F.col("text").alias("kept_text")
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label and the one kept of every group."""
    return vectors.link_vectors(_table(spark, tables_dir, "embeddings"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with the place of each find."""
    found = _table(spark, tables_dir, "documents").select("doc_id", pii.personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s.by_pattern)

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, pii.KINDS)
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places("found").alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest set phrases of two to five words in each language."""
    docs = _table(spark, tables_dir, "documents")
    found = phrases.collocations(phrases.frequent_phrases(docs, F.col("text"), F.col("lang")))
    return found.withColumn("rank", F.col("rank").cast("long"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in its first 16 whitened components."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("deviation", F.col("deviation").cast("long"))

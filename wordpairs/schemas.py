"""Explicit schemas of the landed tables and of the stage tables; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

GRAM_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("rec_key", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

STOP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Column lists of the relations the operators produce, in output order.
UNIGRAM_COLUMNS = ["corpus", "file_name", "rec_key", "word", "year", "match_count"]
BIGRAM_COLUMNS = ["corpus", "file_name", "rec_key", "w1", "w2", "year", "match_count"]
QUARANTINE_COLUMNS = ["ngram_size", "corpus", "file_name", "rec_key", "line", "reason"]
TYPED_NGRAM_COLUMNS = ["corpus", "ngram_size", "w1", "w2", "year", "match_count"]
SCORED_COLUMNS = ["corpus", "decade", "w1", "w2", "c12", "c1", "c2", "n", "llr"]
REPORT_COLUMNS = ["corpus", "decade", "rank", "w1", "w2", "c12", "c1", "c2", "n", "llr"]

# Stage tables, tab-separated text: column name and Spark type, in field order.
TOTALS_STAGE = [("decade", "int"), ("n", "bigint")]
PAIRS_C1_STAGE = [
    ("decade", "int"),
    ("w1", "string"),
    ("w2", "string"),
    ("c12", "bigint"),
    ("c1", "bigint"),
]
SCORED_STAGE = [("decade", "int"), ("w1", "string"), ("w2", "string"), ("llr", "double")]

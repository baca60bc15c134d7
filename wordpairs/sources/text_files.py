"""Raw n-gram count files and stop-list files as they are shipped.

A folder of count files may hold Hadoop SequenceFiles of ``<LongWritable, Text>``, the
value being one count line, and plain UTF-8 text files side by side. Each file is read by
its own kind, which its first bytes tell; file names carry no meaning. All readers give the
columns of the landed tables, so the parsing operators apply unchanged; ingest the files
once to Parquet for repeated runs.

Spark has no DataFrame reader for SequenceFiles, and its text reader drops a byte order
mark, which belongs to the first word here. Files of these two kinds start from an RDD of
records that Hadoop's readers decode inside the tasks. All other text stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.schemas import GRAM_LINES_SCHEMA
from wordpairs.sources.stage_io import list_files, read_head

BYTE_ORDER_MARK = "\ufeff"
# A SequenceFile starts with "SEQ" and its version, 6 at most; a text line could hold a tab there.
SEQUENCE_FILE_START, LAST_VERSION = b"SEQ", 6


def _landed(df: DataFrame, corpus: str) -> DataFrame:
    return df.select(
        F.input_file_name().alias("file_name"),
        F.lit(corpus).alias("corpus"),
        F.col("rec_key").cast("bigint").alias("rec_key"),
        F.current_timestamp().alias("landed_at"),
        F.col("line"),
    ).select(*[f.name for f in GRAM_LINES_SCHEMA.fields])


def read_sequence_lines(spark: SparkSession, paths: Sequence[str], corpus: str) -> DataFrame:
    """Count records from SequenceFiles of (long key, text line); the key is kept as rec_key."""
    rdd = spark.sparkContext.sequenceFile(",".join(paths))
    df = spark.createDataFrame(rdd, "rec_key long, line string", verifySchema=False)
    return _landed(df, corpus)


def read_text_lines(spark: SparkSession, paths: Sequence[str], corpus: str) -> DataFrame:
    """Count records from plain-text files, one per line; rec_key is NULL.

    A line ends at a line feed only, so a carriage return belongs to its line. A byte order
    mark at the start of a file is dropped; ``read_marked_text_lines`` keeps it.
    """
    text = spark.read.text(list(paths), lineSep="\n")
    return _landed(text.select(F.lit(None).alias("rec_key"), F.col("value").alias("line")), corpus)


def read_marked_text_lines(spark: SparkSession, paths: Sequence[str], corpus: str) -> DataFrame:
    """As ``read_text_lines``, for files that start with a byte order mark, which is kept.

    Hadoop's text reader skips the mark but numbers each line by its byte offset, so the
    line at offset 0 gets it back. The offset is kept as rec_key.
    """
    records = spark.sparkContext.newAPIHadoopFile(
        ",".join(paths),
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n"},
    )
    rows = spark.createDataFrame(records, "rec_key long, line string", verifySchema=False)
    mark = F.when(F.col("rec_key") == 0, F.lit(BYTE_ORDER_MARK)).otherwise(F.lit(""))
    return _landed(rows.withColumn("line", F.concat(mark, "line")), corpus)


def _reader_for(head: bytes):
    if head[:3] == SEQUENCE_FILE_START and len(head) == 4 and head[3] <= LAST_VERSION:
        return read_sequence_lines
    return read_marked_text_lines if head[:3] == BYTE_ORDER_MARK.encode() else read_text_lines


def read_count_files(spark: SparkSession, path: str, corpus: str) -> DataFrame:
    """Count records of every file under ``path``, SequenceFiles and text files alike.

    A missing path raises FileNotFoundError, and so does a folder without files. The driver
    reads the first four bytes of each file, several files at a time; the files themselves
    are read by the tasks.
    """
    files = list_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no count files under {path}")
    with ThreadPoolExecutor(max_workers=16) as pool:
        readers = list(pool.map(lambda file: _reader_for(read_head(spark, file, 4)), files))
    parts = [
        read(spark, [file for file, kind in zip(files, readers) if kind is read], corpus)
        for read in (read_sequence_lines, read_text_lines, read_marked_text_lines)
        if read in readers
    ]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    return lines


def read_stop_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of plain stop-list files, one entry per line, for ``load_stopwords``.

    A line ends at a line feed, a carriage return or both together, and the end of a file
    ends its last line. A byte order mark stays part of the first entry. Each list is read
    as one value, which also keeps the mark. A missing file raises FileNotFoundError.
    """
    for path in paths:
        if not list_files(spark, path):
            raise FileNotFoundError(f"stop-list file not found: {path}")
    whole = spark.read.text(list(paths), wholetext=True)
    parts = F.split("value", "\r\n|\r|\n")
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return whole.select(F.input_file_name().alias("list_name"), F.explode(lines).alias("line"))

"""Stage tables and reports as tab-separated text: writers, readers and commit markers.

A stage table is plain text with fields joined by tabs, no header, no quoting and no
escaping; a NULL score is written ``NaN``. Words never hold a tab, as parsing splits on
tabs first, so the format needs no escaping.

Writes go to a fresh attempt folder and become visible only when a ``_COMMITTED`` marker
naming that attempt is written next to it. A stopped job therefore leaves at most an
uncommitted attempt, which readers ignore, and nothing has to be deleted to retry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordpairs.functions.text import double_text, strict_int, strict_long
from wordpairs.schemas import PAIRS_C1_STAGE, SCORED_STAGE, TOTALS_STAGE

STAGE_LAYOUTS = {"totals": TOTALS_STAGE, "pairs_c1": PAIRS_C1_STAGE, "scored": SCORED_STAGE}
COMMIT_MARKER = "_COMMITTED"


# ---------------------------------------------------------------- file system helpers


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file with ``text``; fails if it exists already."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def committed_attempt(spark: SparkSession, table_dir: str) -> str | None:
    """The folder holding the committed rows of a table, or None when not committed."""
    name = read_small_text(spark, f"{table_dir.rstrip('/')}/{COMMIT_MARKER}")
    return f"{table_dir.rstrip('/')}/{name.strip()}" if name else None


def _finished(spark: SparkSession, path: str) -> str:
    """The folder to read for ``path``: its committed attempt, or a plain folder of files."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table not found: {path}")
    attempt = committed_attempt(spark, path)
    if not attempt and any(name.startswith("attempt-") for name in list_dirs(spark, path)):
        raise FileNotFoundError(f"the write of this table did not finish: {path}")
    return attempt or path


def commit_text(lines: DataFrame, table_dir: str) -> str:
    """Write a one-column ``value`` DataFrame as text into a new attempt and commit it."""
    spark = lines.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    target = f"{table_dir.rstrip('/')}/{attempt}"
    lines.write.text(target)
    write_small_text(spark, f"{table_dir.rstrip('/')}/{COMMIT_MARKER}", attempt)
    return target


def commit_parquet(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as Parquet into a new attempt folder and commit it."""
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    target = f"{table_dir.rstrip('/')}/{attempt}"
    df.write.parquet(target)
    write_small_text(df.sparkSession, f"{table_dir.rstrip('/')}/{COMMIT_MARKER}", attempt)
    return target


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, hpath = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file at or under ``path``, but for those named like Spark's own markers.

    A missing path raises FileNotFoundError.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input path not found: {path}")
    fs, hpath = _fs_path(spark, path)
    found, listed = [], fs.listFiles(hpath, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return sorted(found)


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """The first ``size`` bytes of a file, or all of a shorter one."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


# ---------------------------------------------------------------- stage tables


# Scores are decimals, with or without an exponent, or NaN; nothing else a cast accepts.
DECIMAL_OR_NAN = r"^(?:NaN|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$"


def _field_text(name: str, kind: str) -> Column:
    if kind == "double":
        return double_text(F.col(name))
    return F.col(name).cast("string")


def stage_lines(df: DataFrame, kind: str) -> DataFrame:
    """The rows of a stage table as text lines in field order (column ``value``)."""
    layout = STAGE_LAYOUTS[kind]
    return df.select(F.concat_ws("\t", *[_field_text(n, t) for n, t in layout]).alias("value"))


def write_stage(df: DataFrame, table_dir: str, kind: str) -> str:
    """Write ``totals``, ``pairs_c1`` or ``scored`` rows as a committed stage table."""
    return commit_text(stage_lines(df, kind), table_dir)


def _typed_field(parts: Column, index: int, kind: str) -> Column:
    text = F.get(parts, index)
    if kind == "int":
        return strict_int(text)
    if kind == "bigint":
        return strict_long(text)
    if kind == "double":
        return F.when(text.rlike(DECIMAL_OR_NAN), text.try_cast("double"))
    return text


def parse_stage_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows from stage text lines (column ``value``); malformed lines are skipped.

    totals need exactly two integer fields; pairs_c1 at least five fields with integer
    decade, c12 and c1; scored at least four fields with an integer decade and a decimal
    or ``NaN`` score, read as NULL.
    """
    layout = STAGE_LAYOUTS[kind]
    parts = F.split(F.rtrim(F.col("value"), F.lit("\t")), "\t", -1)
    typed = lines.select(
        F.size(parts).alias("_n"),
        *[_typed_field(parts, i, t).alias(n) for i, (n, t) in enumerate(layout)],
    )
    if kind == "totals":
        ok = (F.col("_n") == 2) & F.col("decade").isNotNull() & F.col("n").isNotNull()
    elif kind == "pairs_c1":
        ok = (F.col("_n") >= 5) & F.col("decade").isNotNull() & F.col("c12").isNotNull() & F.col("c1").isNotNull()
    else:
        ok = (F.col("_n") >= 4) & F.col("decade").isNotNull() & F.col("llr").isNotNull()
    out = typed.where(ok).select(*[n for n, _ in layout])
    if kind == "scored":
        out = out.withColumn("llr", F.when(~F.isnan("llr"), F.col("llr")))
    return out


def read_stage(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a stage table from a folder (or committed table folder) of text files.

    A missing path fails the job, and so does a table whose write never finished. Only a
    line feed ends a row: words may hold carriage returns.
    """
    return parse_stage_lines(spark.read.text(_finished(spark, path), lineSep="\n"), kind)


# ---------------------------------------------------------------- reports


def report_lines(report: DataFrame) -> DataFrame:
    """Report rows with ``text`` = decade TAB w1 SPACE w2 TAB score (``NaN`` for NULL)."""
    text = F.concat(
        F.col("decade").cast("string"),
        F.lit("\t"),
        F.col("w1"),
        F.lit(" "),
        F.col("w2"),
        F.lit("\t"),
        double_text(F.col("llr")),
    )
    return report.withColumn("text", text)


def write_report(report: DataFrame, table_dir: str) -> str:
    """Write a report so that each decade lies whole in one file, strongest pair first.

    Rows are hash-partitioned by decade and sorted by decade and rank inside each
    partition, and each partition becomes one file.
    """
    lines = (
        report_lines(report)
        .repartition("decade")
        .sortWithinPartitions("decade", "rank")
        .select(F.col("text").alias("value"))
    )
    return commit_text(lines, table_dir)


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Report files read back: (decade, w1, w2, llr, file_name, line_no, rank).

    A report file holds at most k lines per decade, so each file is read whole and
    numbered; ``rank`` is the line's place among the lines of its decade in that file.
    """
    files = spark.read.text(_finished(spark, path), wholetext=True).select(
        F.input_file_name().alias("file_name"), F.col("value")
    )
    lines = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n", -1)).alias("_i", "line"),
    ).where(F.col("line") != "")
    parts = F.split(F.col("line"), "\t", -1)
    pair = F.get(parts, 1)
    score = F.get(parts, 2)
    rows = lines.select(
        "file_name",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        strict_int(F.get(parts, 0)).alias("decade"),
        F.substring_index(pair, " ", 1).alias("w1"),
        pair.substr(F.instr(pair, " ") + 1, F.length(pair)).alias("w2"),
        F.when(score != "NaN", score.try_cast("double")).alias("llr"),
    )
    first_line = rows.groupBy("file_name", "decade").agg(F.min("line_no").alias("_first"))
    return rows.join(first_line, ["file_name", "decade"]).withColumn(
        "rank", (F.col("line_no") - F.col("_first") + 1).cast("int")
    ).drop("_first")

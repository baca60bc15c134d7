"""Partition sizing from the measured input, and the size-checked broadcast."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wordpairs.jobs import collocations_top100
from wordpairs.session import (
    MAX_SHUFFLE_PARTITIONS,
    TARGET_PARTITION_BYTES,
    broadcast_if_small,
    partition_settings,
    size_for_input,
    stored_bytes,
)

from tests.conftest import data_dir

SQL_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def test_partition_count_follows_the_input():
    mib = 1024 * 1024
    assert partition_settings(0, 8)["spark.sql.shuffle.partitions"] == "16"
    assert partition_settings(10 * mib, 8)["spark.sql.shuffle.partitions"] == "16"
    # 1 TiB on 1000 slots: one partition per 128 MiB of input.
    big = partition_settings(1024 * 1024 * mib, 1000)
    assert big["spark.sql.shuffle.partitions"] == "8192"
    assert big["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(TARGET_PARTITION_BYTES)
    # 100 TiB: capped, and adaptive execution coalesces what comes out small.
    huge = partition_settings(100 * 1024 * 1024 * mib, 8000)
    assert huge["spark.sql.shuffle.partitions"] == str(MAX_SHUFFLE_PARTITIONS)
    # The cap never drops below two waves of tasks.
    assert partition_settings(100 * 1024 * 1024 * mib, 40_000)["spark.sql.shuffle.partitions"] == "80000"


def test_size_for_input_measures_the_tables(spark):
    tables = data_dir("sf0.001")
    paths = [os.path.join(tables, f"{t}.parquet") for t in ("gram1_lines", "gram2_lines", "stop_lines")]
    on_disk = sum(
        os.path.getsize(os.path.join(root, f)) if os.path.isdir(p) else 0
        for p in paths
        for root, _, files in os.walk(p)
        for f in files
    ) + sum(os.path.getsize(p) for p in paths if os.path.isfile(p))
    assert stored_bytes(spark, paths) == on_disk
    before = {k: spark.conf.get(k) for k in SQL_KEYS}
    try:
        applied = size_for_input(spark, paths)
        assert applied["spark.sql.shuffle.partitions"] == str(2 * spark.sparkContext.defaultParallelism)
        assert spark.conf.get("spark.sql.shuffle.partitions") == applied["spark.sql.shuffle.partitions"]
        # The report under the new settings is the same report.
        got = collocations_top100(spark, tables).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = collocations_top100(spark, tables).collect()
    assert sorted(got) == sorted(want)


def test_broadcast_marks_tables_within_the_row_limit(spark):
    small = broadcast_if_small(spark.range(10).withColumn("x", F.col("id") * 2), max_rows=10)
    large = broadcast_if_small(spark.range(11).withColumn("x", F.col("id") * 2), max_rows=10)
    probe = spark.range(100).withColumnRenamed("id", "k")
    plan_small = probe.join(small, probe.k == small.id)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan_small or "BroadcastHashJoin" in plan_small
    assert small.count() == 10 and large.count() == 11

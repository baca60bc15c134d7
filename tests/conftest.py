"""Shared fixtures: a local Spark session and comparison against DuckDB statements."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from wordpairs.session import build_session

TABLES = ("gram1_lines", "gram2_lines", "stop_lines", "documents")


def data_dir(scale: str) -> str:
    """A folder of the test tables; TEST_DATA_DIR names the folder holding all scales."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = build_session(
        "local[4]",
        app_name="wordpairs-tests",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": str(checkpoints), "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6) + 0.0
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(spark_rows, expected_rows) -> None:
    got, want = as_multiset(spark_rows), as_multiset(expected_rows)
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        raise AssertionError(
            f"{len(got)} rows against {len(want)} expected; unexpected {extra}; missing {missing}"
        )

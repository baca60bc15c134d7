"""Rows in the order of a key, spread over tasks, each row seeing the one after it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def in_order_with_next(rows: DataFrame, key: str, tie: str) -> DataFrame:
    """Partition ``rows`` by ranges of the integer column ``key``, each sorted by key.

    After the last row of a range comes a copy of the row that follows it in the next
    range, marked by the added column ``borrowed``; after the very last row comes the very
    first. So every row's successor is the next row of its own partition. Null keys count
    as lowest, and rows with equal keys are ordered by ``tie``. Only the ids are read to
    find the ranges, and the driver holds one number per range.
    """
    spark = rows.sparkSession
    many = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(key).cast("long"), F.lit(LOWEST))
    cuts = [i / many for i in range(1, many)] or [0.5]
    found = rows.select(F.percentile_approx(order, cuts, 20 * many)).first()[0] or []
    bounds = np.unique(np.array(found, np.int64))

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(), "left").astype(np.int32))

    ranges = rows.select(order.alias("k")).select("k", range_of("k").alias("range"))
    firsts = sorted((r.range, r.first) for r in ranges.groupBy("range").agg(F.min("k").alias("first")).collect())
    starts = np.array([first for _, first in firsts], np.int64)
    # The first row of each range is lent to the range before it, in a circle.
    lenders = np.array([firsts[i - 1][0] for i in range(len(firsts))], np.int32)

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy()
        own = np.searchsorted(bounds, values, "left")
        at = np.minimum(np.searchsorted(starts, values), max(len(starts) - 1, 0))
        lent = starts[at] == values if len(starts) else np.zeros(len(values), bool)
        pairs = [[o, -1 - lenders[a]] if x else [o] for o, a, x in zip(own.tolist(), at.tolist(), lent.tolist())]
        return pa.array(pairs, pa.list_(pa.int32()))

    dealt = rows.withColumn("place", F.explode(places(order)))
    target = F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place"))
    return (
        dealt.withColumn("borrowed", F.col("place") < 0)
        .repartitionById(max(many, len(bounds) + 1), target)
        .drop("place")
        .sortWithinPartitions("borrowed", F.col(key).asc_nulls_first(), tie)
    )

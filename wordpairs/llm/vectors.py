"""Near-duplicate vectors by spherical-cap filters (structured random product codes).

A filter is a direction made of one codeword for each half of the vector, so a few dozen
codewords per half give thousands of filters. A vector is decoded to the list of all
filters whose direction it exceeds a threshold on; the threshold is its own best score
less a margin, so every vector has some filters and close vectors share one. Vectors are
joined on the filters they share and compared in double precision.

Equal vectors take part once, with the number of their copies, so a vector that makes up a
large share of a table costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.components import components
from wordpairs.llm.stored import stored
from wordpairs.operators.joins import skew_safe_lookup
from wordpairs.session import broadcast_if_small

# Codewords for each half, and how far below its best filter a vector still joins. At a
# cosine of 0.93 two random 64-dimensional vectors share a filter in 998 of 1000 cases,
# closer ones practically always.
CODEWORDS = 64
MARGIN = 0.5
# Members of one filter that are compared at a time.
BLOCK_ROWS = 512
# Copies of one vector that look up their outcome in one task.
COPIES_PER_SLICE = 10_000


def codebook(width: int, words: int, seed: int) -> np.ndarray:
    """Unit codewords: the axes of random rotations, in both directions."""
    rng = np.random.default_rng([seed, width, words])
    axes = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-words // (2 * width)))]
    return np.concatenate([np.concatenate([a, -a]) for a in axes])[:words]


def decode_filters(vectors: np.ndarray, words: int = CODEWORDS, margin: float = MARGIN) -> list[np.ndarray]:
    """For each unit vector, the sorted numbers of all filters it exceeds its threshold on."""
    halves = np.array_split(vectors, 2, axis=1)
    left, right = (
        h @ codebook(h.shape[1], words, i).T * np.sqrt(h.shape[1]) if h.shape[1] else np.zeros((len(h), 1))
        for i, h in enumerate(halves)
    )
    best = right.max(axis=1)
    limit = left.max(axis=1) + best - margin
    rows, first = np.nonzero(left + best[:, None] >= limit[:, None])
    hit, second = np.nonzero(left[rows, first][:, None] + right[rows] >= limit[rows][:, None])
    numbers = (first[hit] * words + second).astype(np.int32)
    return np.split(numbers, np.searchsorted(rows[hit], np.arange(1, len(vectors))))


def compare_block(ids, copies, own_block, vectors, filters, this: int, crossing: bool, threshold: float):
    """Links within the members of one filter, or between two blocks of them.

    Each member stands for so many ``copies``. Returns for each the number of links not found under a smaller shared filter
    (a pair that shares several filters counts once), and the smallest id it is connected
    to here.
    """
    linked = (vectors @ vectors.T >= threshold) & (ids[:, None] != ids[None, :])
    if crossing:
        linked &= own_block[:, None] != own_block[None, :]
    roots = ids.copy()
    while True:
        near = np.where(linked, roots[None, :], roots[:, None]).min(axis=1)
        if (near == roots).all():
            break
        roots = near
    some = np.flatnonzero(linked.any(axis=1))
    counts = np.zeros(len(ids), np.int64)
    if len(some):
        smaller = [filters[i][filters[i] < this] for i in some]
        names, places = np.unique(np.concatenate(smaller), return_inverse=True)
        held = np.zeros((len(some), max(len(names), 1)), np.float32)
        held[np.repeat(np.arange(len(some)), [len(s) for s in smaller]), places] = 1
        counts[some] = (linked[np.ix_(some, some)] & (held @ held.T == 0)) @ copies[some].astype(float)
    return counts, roots


def link_vectors(
    table: DataFrame, threshold: float = 0.93,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``threshold``.

    Returns one row per input row: the id column, ``n_links``, ``component_id`` (smallest
    id reachable over links, itself included) and ``kept`` (it is that smallest id).

    Vectors that are null, zero or empty or hold nulls or non-finite numbers, and rows
    without a label or id, link with nothing. Vectors of different lengths do not link.
    Rows that repeat an id do not link with each other; each counts for its neighbours, and
    those whose vectors can link share their outcome. An empty table gives no rows.
    """
    source = table.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    usable = F.coalesce(F.expr(
        "id is not null and label is not null and size(vector) > 0 and exists(vector, v -> v <> 0)"
        " and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))"
    ), F.lit(False))
    # Copies are told by 128 bits of hashes. Rows that repeat an id are copies of each other only.
    repeated = broadcast_if_small(
        source.where("id is not null").groupBy("id").count().where("count > 1").select(F.col("id").alias("own"))
    )
    keyed = source.withColumn("usable", usable).join(repeated, F.col("id") == F.col("own"), "left").withColumns({
        "key1": F.when(F.col("usable"), F.xxhash64("label", "vector", "own")).otherwise(F.xxhash64("id")),
        "key2": F.when(F.col("usable"), F.xxhash64(F.lit(1), "label", "vector", "own")).otherwise(F.lit(0)),
    })
    groups = keyed.where("usable").groupBy("key1", "key2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("own").alias("own"),
        F.first("label").alias("label"), F.first("vector").alias("vector"),
    )

    @F.arrow_udf("array<int>")
    def filters_of(vectors: pa.Array) -> pa.Array:
        found: list = [None] * len(vectors)
        sizes = np.array([len(v) for v in vectors])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            for row, numbers in zip(rows.tolist(), decode_filters(_unit(values))):
                found[row] = numbers
        return pa.array(found, pa.list_(pa.int32()))

    decoded = stored(groups.withColumn("filters", filters_of("vector")), "vector-filters")
    members = decoded.withColumn("filter", F.explode("filters")).withColumn("size", F.size("vector"))
    group = ["label", "size", "filter"]
    crowded = stored(
        members.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1"),
        "vector-crowded",
    )
    # A crowded filter is cut into blocks, and every pair of blocks is compared on its own.
    dealt = (
        members.join(crowded, group, "left")
        .withColumn("block", F.pmod(F.xxhash64("id", "key1"), F.coalesce("blocks", F.lit(1))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("job", F.xxhash64(*group, "low", "high"))
    )
    bins = 8 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("job").combine_chunks()
        job, ids, copies, block, this, low, high = (
            rows.column(c).to_numpy() for c in ("job", "id", "copies", "block", "filter", "low", "high")
        )
        ends = np.r_[np.flatnonzero(np.diff(job)) + 1, len(job)]
        out = []
        for start, end in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist()):
            if end - start < 2:
                continue
            part = rows.slice(start, end - start)
            values = part.column("vector").combine_chunks().flatten().to_numpy().reshape(end - start, -1)
            filters = [np.array(f) for f in part.column("filters").to_pylist()]
            counts, roots = compare_block(
                ids[start:end], copies[start:end], block[start:end], _unit(values), filters, this[start],
                low[start] != high[start], threshold,
            )
            some = (counts > 0) | (roots != ids[start:end])
            out.append((ids[start:end][some], counts[some], roots[some]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "root"), columns)))

    found = stored(
        dealt.select(
            "job", "id", "copies", "block", "filter", "low", "high", "vector", "filters", F.pmod("job", F.lit(bins)).alias("bin")
        )
        .groupBy("bin").applyInArrow(compare, "id long, links long, root long"),
        "vector-links",
    )
    totals = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    others = F.when(F.col("own").isNull(), F.col("copies") - 1).otherwise(F.lit(0))
    outcomes = stored(
        decoded.select("id", "key1", "key2", "own", "copies").join(totals, "id", "left").join(classes, "id", "left").select(
            F.col("key1").alias("_key1"), F.col("key2").alias("_key2"), "copies",
            (F.coalesce("n_links", F.lit(0)) + others).alias("n_links"), F.coalesce("component", "id").alias("component"),
        ),
        "vector-outcomes",
    )
    hot = F.broadcast(outcomes.where(F.col("copies") > COPIES_PER_SLICE).select(
        F.col("_key1").alias("_hot0"), F.col("_key2").alias("_hot1"),
        F.ceil(F.col("copies") / COPIES_PER_SLICE).cast("int").alias("_slices"),
    ))
    rows = skew_safe_lookup(
        keyed.select("id", "key1", "key2"), outcomes.drop("copies"), ["key1", "key2"], ["_key1", "_key2"], ["id"], "left", hot
    )
    component = F.coalesce("component", "id")
    return rows.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def _unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest part so that squares stay finite."""
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)

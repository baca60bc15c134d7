"""Attach word counts and corpus sizes to pair counts.

The word-count joins are many-to-one lookups keyed by (corpus, decade, word). A frequent
word such as ``The`` is the first word of a large share of all pairs, so its key would
put a large share of the join into one task. ``skew_safe_lookup`` finds such hot keys
from the data and splits each into slices: the pair side spreads its rows over the
slices by a hash of the partner word, and the lookup side repeats the one matching row
once per slice. The result is exactly that of the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.session import broadcast_if_small

# Pair rows per key above which a key is split, and the rows each slice then holds.
ROWS_PER_SLICE = 1_000_000


def hot_keys(key_rows: DataFrame, keys: Sequence[str], rows_per_slice: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_slice`` rows, and the number of slices for each.

    The result holds at most len(key_rows) / rows_per_slice rows, so broadcasting it is
    bounded by construction. Columns: ``_hot0.._hotN`` for the keys, then ``_slices``.
    """
    return _sliced(key_rows.groupBy(*keys).count(), keys, "count", rows_per_slice)


def hot_words(word_counts: DataFrame, rows_per_slice: int | None = None) -> DataFrame:
    """As ``hot_keys``, for pairs and words that were counted in the same texts.

    There a word stands first, or second, in no more differing pairs than its own count
    ``c``, so the pairs, of which there are far more, need not be read.
    """
    return _sliced(word_counts, ["corpus", "decade", "word"], "c", rows_per_slice)


def _sliced(counted: DataFrame, keys: Sequence[str], count: str, rows_per_slice: int | None) -> DataFrame:
    rows_per_slice = rows_per_slice or ROWS_PER_SLICE
    return F.broadcast(
        counted.where(F.col(count) > rows_per_slice).select(
            *[F.col(k).alias(f"_hot{i}") for i, k in enumerate(keys)],
            F.ceil(F.col(count) / rows_per_slice).cast("int").alias("_slices"),
        )
    )


def skew_safe_lookup(
    big: DataFrame,
    lookup: DataFrame,
    big_keys: Sequence[str],
    lookup_keys: Sequence[str],
    spread_cols: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``lookup`` (at most one row per key), splitting hot keys.

    ``lookup`` must use column names distinct from ``big``. ``hot`` is a table from
    ``hot_keys``; by default it is computed from ``big`` itself. A table computed from a
    superset of ``big``'s rows also works, as it can only overstate a key's size.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_lookup supports inner and left joins")
    if hot is None:
        hot = hot_keys(big, big_keys)
    hot_names = [f"_hot{i}" for i in range(len(big_keys))]

    def on(left_cols: Sequence[str]):
        cond = None
        for a, b in zip(left_cols, hot_names):
            term = F.col(a) == F.col(b)
            cond = term if cond is None else cond & term
        return cond

    spread = F.xxhash64(*[F.col(c) for c in spread_cols])
    big_salted = (
        big.join(hot, on(big_keys), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_slices").isNull(), F.lit(0)).otherwise(
                F.pmod(spread, F.col("_slices")).cast("int")
            ),
        )
        .drop("_slices", *hot_names)
    )
    lookup_salted = (
        lookup.join(hot, on(lookup_keys), "left")
        .withColumn(
            "_lsalt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_slices"), F.lit(1)) - 1)),
        )
        .drop("_slices", *hot_names)
    )
    cond = F.col("_salt") == F.col("_lsalt")
    for a, b in zip(big_keys, lookup_keys):
        cond = cond & (F.col(a) == F.col(b))
    return big_salted.join(lookup_salted, cond, how).drop("_salt", "_lsalt", *lookup_keys)


def _counts_as(word_counts: DataFrame, value: str) -> DataFrame:
    return word_counts.select(
        F.col("corpus").alias("_lc"),
        F.col("decade").alias("_ld"),
        F.col("word").alias("_lw"),
        F.col("c").alias(value),
    )


def attach_c1(
    pair_counts: DataFrame,
    word_counts: DataFrame,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Pair counts with c1, the decade count of the first word; pairs without one dropped."""
    joined = skew_safe_lookup(
        pair_counts,
        _counts_as(word_counts, "c1"),
        ["corpus", "decade", "w1"],
        ["_lc", "_ld", "_lw"],
        spread_cols=["w2"],
        how=how,
        hot=hot,
    )
    return joined.select("corpus", "decade", "w1", "w2", "c12", "c1")


def attach_c2(
    pairs_c1: DataFrame,
    word_counts: DataFrame,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Pairs with c1 plus c2, the decade count of the second word; pairs without one dropped."""
    joined = skew_safe_lookup(
        pairs_c1,
        _counts_as(word_counts, "c2"),
        ["corpus", "decade", "w2"],
        ["_lc", "_ld", "_lw"],
        spread_cols=["w1"],
        how=how,
        hot=hot,
    )
    return joined.select("corpus", "decade", "w1", "w2", "c12", "c1", "c2")


def attach_total(pairs_c2: DataFrame, totals: DataFrame) -> DataFrame:
    """Pairs with both word counts plus n, the corpus size of their decade.

    There is one total per corpus and decade; the table is broadcast after its size is
    checked, so the pairs are not shuffled by decade, a key with very few values.
    """
    side = broadcast_if_small(
        totals.select(F.col("corpus").alias("_tc"), F.col("decade").alias("_td"), "n")
    )
    cond = (F.col("corpus") == F.col("_tc")) & (F.col("decade") == F.col("_td"))
    return pairs_c2.join(side, cond, "inner").select(
        "corpus", "decade", "w1", "w2", "c12", "c1", "c2", "n"
    )


def unmatched_pairs(pair_counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Pair counts that the word-count joins drop, with which word lacks a count."""
    with_c1 = attach_c1(pair_counts, word_counts, how="left")
    hot_second = hot_keys(pair_counts, ["corpus", "decade", "w2"])
    with_both = attach_c2(with_c1, word_counts, how="left", hot=hot_second)
    missing = (
        F.when(F.col("c1").isNull() & F.col("c2").isNull(), F.lit("both"))
        .when(F.col("c1").isNull(), F.lit("w1"))
        .when(F.col("c2").isNull(), F.lit("w2"))
    )
    return (
        with_both.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("corpus", "decade", "w1", "w2", "c12", "missing")
    )

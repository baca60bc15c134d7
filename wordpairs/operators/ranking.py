"""Ranking within corpus and decade, top-k reports and score statistics.

A corpus has only tens of decades, so a window partitioned by decade alone would sort a
whole decade in one task. Two plans avoid that:

* ``top_k`` keeps ``row_number() <= k`` directly on the window, which Spark plans as a
  per-partition group limit before the shuffle: each map task sends at most k rows per
  decade, however large the decade.
* ``rank_within`` numbers every row. It range-partitions on the full sort key, which is
  unique, so a decade spreads over as many tasks as its size needs; each task numbers
  its rows, and small per-task counts turn local positions into ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordpairs.functions.score import rounded_score
from wordpairs.schemas import REPORT_COLUMNS
from wordpairs.session import broadcast_if_small, checkpoint_dir

# Spark plans the group limit for k up to spark.sql.optimizer.windowGroupLimitThreshold.
WINDOW_LIMIT_MAX_K = 1000
GROUP = ["corpus", "decade"]


def score_order(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Add the ranking key: score rounded to 6 decimals ascending, NULL last, then w1, w2.

    The key columns are never NULL (a flag carries the NULL), so they compare the same
    way in every operator, including struct comparisons.
    """
    keyed = df.withColumn("_nl", F.col("llr").isNull()).withColumn(
        "_rl", F.coalesce(rounded_score(F.col("llr")), F.lit(0.0))
    )
    return keyed, [F.col("_nl"), F.col("_rl"), F.col("w1"), F.col("w2")]


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of each group by a total order, numbered from 1."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    if k > WINDOW_LIMIT_MAX_K:
        ranked = rank_within(df, group, order, rank_col)
        return ranked.where(F.col(rank_col) <= k)
    window = Window.partitionBy(*group).orderBy(*order)
    numbered = df.withColumn(rank_col, F.row_number().over(window))
    return numbered.where(F.col(rank_col) <= k)


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number every row of each group by a total order, without a task per group.

    ``order`` must be ascending, NULL-free and unique within a group. The sorted rows are
    pinned with a reliable checkpoint, because their task positions feed two branches
    that must agree.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (
        ordered.withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = tagged.groupBy(*group, "_task").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    offsets = offsets.select(
        *[F.col(g).alias(f"_o{i}") for i, g in enumerate(group)],
        F.col("_task").alias("_otask"),
        "_first",
        "_before",
    )
    cond = F.col("_task") == F.col("_otask")
    for i, g in enumerate(group):
        cond = cond & (F.col(g) == F.col(f"_o{i}"))
    ranked = tagged.join(broadcast_if_small(offsets), cond, "inner").withColumn(
        rank_col, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    )
    return ranked.drop("_task", "_pos", "_first", "_before", "_otask", *[f"_o{i}" for i in range(len(group))])


def rank_pairs_by_decade(scored: DataFrame) -> DataFrame:
    """Every scored pair with its rank in its corpus and decade: (corpus, decade, rank, w1, w2, llr)."""
    keyed, order = score_order(scored.select("corpus", "decade", "w1", "w2", "llr"))
    ranked = rank_within(keyed, GROUP, order)
    return ranked.select("corpus", "decade", "rank", "w1", "w2", "llr")


def top_pairs(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k strongest pairs of each corpus and decade with their counts; ties at k cut."""
    keyed, order = score_order(scored)
    return top_k(keyed, GROUP, order, k).select(*REPORT_COLUMNS)


def attracting_pairs_top(scored: DataFrame, k: int = 100) -> DataFrame:
    """As top_pairs, among pairs seen more often than chance (c12 * n > c1 * c2) only."""
    from wordpairs.functions.score import attracts

    kept = scored.where(
        F.col("llr").isNotNull() & attracts(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    )
    return top_pairs(kept, k)


def frequent_pairs(scored: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent scored pairs of each corpus and decade, by c12 then w1, w2."""
    order = [F.col("c12").desc(), F.col("w1"), F.col("w2")]
    return top_k(scored, GROUP, order, k).select("corpus", "decade", "rank", "w1", "w2", "c12", "llr")


def ties_at_cut(scored: DataFrame, k: int = 100) -> DataFrame:
    """For decades with more than k pairs: the rounded score at rank k, how many pairs
    share it and how many of those fall outside the top k.

    Only the first k + 1 rows per decade are ranked; the tie count is one partial
    aggregate over the scored rows against a broadcast table with one row per decade.
    """
    keyed, order = score_order(scored)
    head = top_k(keyed, GROUP, order, k + 1)
    cut = (
        head.where(F.col("rank") == k)
        .select(
            F.col("corpus").alias("_cc"),
            F.col("decade").alias("_cd"),
            F.col("_nl").alias("_cnl"),
            F.col("_rl").alias("_crl"),
        )
    )
    has_more = head.where(F.col("rank") == k + 1).select(
        F.col("corpus").alias("_mc"), F.col("decade").alias("_md")
    )
    cut = cut.join(has_more, (F.col("_cc") == F.col("_mc")) & (F.col("_cd") == F.col("_md")), "left_semi")
    cut_side = F.broadcast(cut)  # one row per corpus and decade
    same = (F.col("_nl") == F.col("_cnl")) & (F.col("_nl") | (F.col("_rl") == F.col("_crl")))
    on = (F.col("corpus") == F.col("_cc")) & (F.col("decade") == F.col("_cd"))
    tied = (
        keyed.join(cut_side, on, "inner")
        .where(same)
        .groupBy("_cc", "_cd")
        .agg(F.count(F.lit(1)).alias("tied"))
    )
    inside = (
        head.where(F.col("rank") <= k)
        .join(cut_side, on, "inner")
        .where(same)
        .groupBy("_cc", "_cd")
        .agg(F.count(F.lit(1)).alias("_inside"))
        .select(F.col("_cc").alias("_ic"), F.col("_cd").alias("_id"), "_inside")
    )
    return (
        cut_side.join(tied, ["_cc", "_cd"], "inner")
        .join(inside, (F.col("_cc") == F.col("_ic")) & (F.col("_cd") == F.col("_id")), "inner")
        .select(
            F.col("_cc").alias("corpus"),
            F.col("_cd").alias("decade"),
            F.when(~F.col("_cnl"), F.col("_crl")).alias("cut_llr"),
            F.col("tied"),
            (F.col("tied") - F.col("_inside")).alias("tied_outside"),
        )
    )


QUANTILES = (0.001, 0.01, 0.1, 0.5)


def llr_quantiles(scored: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate score quantiles per corpus and decade from mergeable sketches.

    The rank error of each value is at most m / accuracy, m being the exact count.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    stats = (
        scored.where(F.col("llr").isNotNull())
        .groupBy("corpus", "decade")
        .agg(
            F.percentile_approx("llr", qs, accuracy).alias("_vals"),
            F.count(F.lit(1)).alias("m"),
        )
    )
    return stats.select(
        "corpus",
        "decade",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("llr_q"))).alias("_z"),
        "m",
    ).select("corpus", "decade", F.col("_z.q").alias("q"), F.col("_z.llr_q").alias("llr_q"), "m")

"""How pairs move through the decades: trends, newcomers, persistent pairs and lookups.

Ranks of a few chosen rows are computed as one plus the number of rows of the same
decade that sort before them: a broadcast table of the chosen rows joined to the scored
pairs, and a partial count. No decade is sorted as a whole for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.operators.ranking import GROUP, rank_pairs_by_decade, score_order, top_k
from wordpairs.session import broadcast_if_small


def _sorts_before(nl: Column, rl: Column, w1: Column, w2: Column, tnl: Column, trl: Column, tw1: Column, tw2: Column) -> Column:
    """True when key (nl, rl, w1, w2) sorts strictly before (tnl, trl, tw1, tw2)."""
    return (nl < tnl) | (
        (nl == tnl)
        & ((rl < trl) | ((rl == trl) & ((w1 < tw1) | ((w1 == tw1) & (w2 < tw2)))))
    )


def _ranks_of(keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """For chosen rows (with ``_t*`` key columns), their rank among all rows of the decade."""
    side = broadcast_if_small(chosen)
    on = (F.col("corpus") == F.col("_tc")) & (F.col("decade") == F.col("_td"))
    earlier = _sorts_before(
        F.col("_nl"), F.col("_rl"), F.col("w1"), F.col("w2"),
        F.col("_tnl"), F.col("_trl"), F.col("_tw1"), F.col("_tw2"),
    )
    before = (
        keyed.select("corpus", "decade", "_nl", "_rl", "w1", "w2")
        .join(side.select("_tc", "_td", "_tnl", "_trl", "_tw1", "_tw2"), on, "inner")
        .where(earlier)
        .groupBy("_tc", "_td", "_tw1", "_tw2")
        .agg(F.count(F.lit(1)).alias("_before"))
    )
    return side.join(before, ["_tc", "_td", "_tw1", "_tw2"], "left").withColumn(
        "_rank", (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("int")
    )


def _as_chosen(keyed: DataFrame, extra: list[str]) -> DataFrame:
    return keyed.select(
        F.col("corpus").alias("_tc"),
        F.col("decade").alias("_td"),
        F.col("_nl").alias("_tnl"),
        F.col("_rl").alias("_trl"),
        F.col("w1").alias("_tw1"),
        F.col("w2").alias("_tw2"),
        *extra,
    )


def pair_history(scored: DataFrame, w1: str, w2: str) -> DataFrame:
    """One ordered pair in every decade where it is scored, with its counts and rank."""
    keyed, _ = score_order(scored)
    target = keyed.where((F.col("w1") == F.lit(w1)) & (F.col("w2") == F.lit(w2)))
    chosen = _as_chosen(target, ["c12", "c1", "c2", "n", "llr"])
    ranked = _ranks_of(keyed, chosen)
    return ranked.select(
        F.col("_tc").alias("corpus"),
        F.col("_td").alias("decade"),
        "c12", "c1", "c2", "n", "llr",
        F.col("_rank").alias("rank"),
    )


def word_partners_top(scored: DataFrame, word: str, k: int = 20) -> DataFrame:
    """The k strongest partners of ``word`` per corpus and decade, in either position.

    ``rank`` numbers the word's pairs within the decade; ``pair_rank`` is the pair's rank
    among all pairs of the decade.
    """
    keyed, order = score_order(scored)
    hits = keyed.where((F.col("w1") == F.lit(word)) | (F.col("w2") == F.lit(word)))
    first = top_k(hits, GROUP, order, k)
    chosen = _as_chosen(first, ["llr", "rank"])
    ranked = _ranks_of(keyed, chosen)
    return ranked.select(
        F.col("_tc").alias("corpus"),
        F.col("_td").alias("decade"),
        "rank",
        F.when(F.col("_tw1") == F.lit(word), F.col("_tw2")).otherwise(F.col("_tw1")).alias("partner"),
        F.when(F.col("_tw1") == F.lit(word), F.lit(1)).otherwise(F.lit(2)).alias("position"),
        F.col("_rank").alias("pair_rank"),
        "llr",
    )


def collocation_trends(scored: DataFrame, k: int = 100) -> DataFrame:
    """Every pair that reached some decade's top k, in every decade where it is scored."""
    ranked = rank_pairs_by_decade(scored)
    reached = (
        ranked.where(F.col("rank") <= k)
        .select(F.col("corpus").alias("_pc"), F.col("w1").alias("_p1"), F.col("w2").alias("_p2"))
        .distinct()
    )
    on = (F.col("corpus") == F.col("_pc")) & (F.col("w1") == F.col("_p1")) & (F.col("w2") == F.col("_p2"))
    return ranked.join(broadcast_if_small(reached), on, "left_semi").select(
        "corpus", "w1", "w2", "decade", "llr", "rank", (F.col("rank") <= k).alias("in_top100")
    )


def new_collocations(report: DataFrame) -> DataFrame:
    """Report rows whose pair was not in the report of the previous decade."""
    previous = report.select(
        F.col("corpus").alias("_pc"),
        (F.col("decade") + 10).alias("_pd"),
        F.col("w1").alias("_p1"),
        F.col("w2").alias("_p2"),
    )
    on = (
        (F.col("corpus") == F.col("_pc"))
        & (F.col("decade") == F.col("_pd"))
        & (F.col("w1") == F.col("_p1"))
        & (F.col("w2") == F.col("_p2"))
    )
    return report.join(previous, on, "left_anti").select("corpus", "decade", "rank", "w1", "w2", "llr")


def persistent_collocations(report: DataFrame, min_decades: int = 3) -> DataFrame:
    """Pairs in the report of at least ``min_decades`` decades, with span and best rank."""
    return (
        report.groupBy("corpus", "w1", "w2")
        .agg(
            F.countDistinct("decade").alias("decades"),
            F.min("decade").alias("first_decade"),
            F.max("decade").alias("last_decade"),
            F.min("rank").alias("best_rank"),
        )
        .where(F.col("decades") >= min_decades)
    )


def _ratio_key(part: Column, whole: Column) -> Column:
    """Orders fractions of positive 64-bit integers exactly: 54 digits after the point.

    Two different fractions of this kind differ within their first 38 digits.
    """
    def wide(value: Column) -> Column:
        return value.cast("decimal(19,0)")

    digits, rest = [F.call_function("div", part, whole)], part % whole
    for _ in range(3):
        shifted = wide(rest) * F.lit(10**18).cast("decimal(19,0)")
        digits.append(F.call_function("div", shifted, wide(whole)))
        rest = shifted % wide(whole)
    return F.struct(*[d.alias(f"d{i}") for i, d in enumerate(digits)])


def pair_lifespans(bigrams: DataFrame, yearly_totals: DataFrame) -> DataFrame:
    """When each ordered pair first and last occurs, and in which year it was most in use.

    A pair occurs in the years where its counts add up to more than 0. The peak is the year
    of its largest share of all words, the earliest of equal ones; years without a positive
    total cannot be the peak. Shares are compared exactly, inside one aggregate per pair.
    """
    yearly = (
        bigrams.groupBy("corpus", "w1", "w2", "year").agg(F.sum("match_count").alias("count")).where("count > 0")
    )
    side = broadcast_if_small(yearly_totals.where("n > 0").select(F.col("corpus").alias("_tc"), F.col("year").alias("_ty"), "n"))
    counted = yearly.join(side, (F.col("corpus") == F.col("_tc")) & (F.col("year") == F.col("_ty")), "left")
    share = F.struct(_ratio_key(F.col("count"), F.col("n")).alias("key"), (-F.col("year")).alias("back"), "count", "n")
    spans = counted.groupBy("corpus", "w1", "w2").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("year").alias("years"),
        F.sum("count").alias("c"),
        F.max(F.when(F.col("n").isNotNull(), share)).alias("_peak"),
    )
    return spans.select(
        "corpus", "w1", "w2", "first_year", "last_year", "years", "c",
        (-F.col("_peak.back")).alias("peak_year"),
        (F.lit(1000000) * F.col("_peak.count").cast("double") / F.col("_peak.n")).alias("peak_per_million"),
    )

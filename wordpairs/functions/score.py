"""The binomial log-likelihood ratio of a word pair, as one JVM-side column expression.

This is Dunning's log lambda (Computational Linguistics 19(1), 1993) with natural
logarithms and without the usual factor of -2: independent words score 0 and every
association, attraction or avoidance, scores below 0. Lower means stronger.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_likelihood(k: Column, m: Column, x: Column) -> Column:
    """k*ln(x) + (m-k)*ln(1-x), or 0 when x is 0 or 1."""
    return F.when((x == 0.0) | (x == 1.0), F.lit(0.0)).otherwise(
        k.cast("double") * F.ln(x) + (m - k).cast("double") * F.ln(F.lit(1.0) - x)
    )


def _in_unit_interval(x: Column) -> Column:
    return x.isNotNull() & (x >= 0.0) & (x <= 1.0)


def llr(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Log-likelihood ratio of (c12, c1, c2, n); NULL where the counts make it undefined.

    p = c2/n, p1 = c12/c1, p2 = (c2-c12)/(n-c1). The score is NULL when a denominator
    is 0 or one of the three probabilities lies outside [0, 1]. The four terms are added
    in a fixed order so that results repeat exactly.
    """
    rest_pair = c2 - c12
    rest_all = n - c1
    p = F.try_divide(c2.cast("double"), n.cast("double"))
    p1 = F.try_divide(c12.cast("double"), c1.cast("double"))
    p2 = F.try_divide(rest_pair.cast("double"), rest_all.cast("double"))
    valid = (
        (n != 0)
        & (c1 != 0)
        & (rest_all != 0)
        & _in_unit_interval(p)
        & _in_unit_interval(p1)
        & _in_unit_interval(p2)
    )
    score = (
        _log_likelihood(c12, c1, p)
        + _log_likelihood(rest_pair, rest_all, p)
        - _log_likelihood(c12, c1, p1)
        - _log_likelihood(rest_pair, rest_all, p2)
    )
    return F.when(valid, score)


def attracts(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """True when c12 * n > c1 * c2, compared exactly in 38-digit decimals (no overflow)."""

    def wide(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    return F.coalesce(wide(c12) * wide(n) > wide(c1) * wide(c2), F.lit(False))


def rounded_score(score: Column) -> Column:
    """The score rounded to 6 decimals, with -0.0 folded into 0.0, as used for ranking."""
    return F.round(score, 6) + F.lit(0.0)

"""Quality scores learned from preference pairs (Bradley-Terry).

Every labelled good text should be preferred to every labelled bad one. The model gives
each text a strength, linear in its features, and the probability that one text is
preferred to another is the logistic function of the difference of their strengths. It is
fitted by logistic loss over all pairs of a good and a bad text. Strengths have no natural
zero, so the cut between keeping and dropping is a quantile of the strengths of all
labelled texts.

The pairs are never built. For each step of the fit Spark adds up the features of texts of
nearly the same strength, and the loss of all pairs follows from these sums.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.session import pin

# Texts whose strengths differ by less than one part of a unit are added up together; so are
# those stronger or weaker than the limit, where preferences are certain.
PARTS, LIMIT = 16, 30
# Every score at the chosen quantile of strengths becomes this value.
KEEP_SCORE = 0.7

FEATURES = [
    "upper", "digits", "symbols", "marks", "line_ends", "word_length", "new_words",
    "same_neighbours", "odd_word_ends", "no_words",
]
# Classes of bytes whose share of the text is a feature; all others count as plain.
UPPER, DIGIT, SYMBOL, MARK, LINE_END, PLAIN = range(6)


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, PLAIN, np.uint8)
    kinds[0x21:0x7F] = SYMBOL
    kinds[np.frombuffer(b".,;:'\"()-?", np.uint8)] = MARK
    kinds[0x30:0x3A] = DIGIT
    kinds[0x41:0x5B] = UPPER
    kinds[0x61:0x7B] = PLAIN
    kinds[0x0A] = LINE_END
    return kinds


BYTE_CLASSES = _byte_classes()


def text_features(text: str | None) -> list[float]:
    """Shares of characters and words that tell prose from junk; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * (len(FEATURES) - 1) + [1.0]
    codes = np.frombuffer(data, np.uint8)
    kinds = BYTE_CLASSES[codes]
    shares = np.bincount(kinds, minlength=PLAIN + 1)[:PLAIN] / len(data)
    many = len(words)
    odd_ends = np.count_nonzero((kinds[:-1] == SYMBOL) & (codes[1:] <= 0x20)) + (kinds[-1] == SYMBOL)
    same = sum(map(bytes.__eq__, words, words[1:]))
    # Long texts repeat words by nature: new words grow like a power of the length.
    new = min(len(set(words)) / many**0.85, 1.5)
    length = min(len(data) / many, 40.0) / 10
    return [*shares.tolist(), length, new, same / many, float(odd_ends) / many, 0.0]


@dataclasses.dataclass(frozen=True)
class PairwiseModel:
    """Weights of the strength, and the strength at the chosen quantile."""

    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that rise with the strength and are KEEP_SCORE at the cut."""
        above = features @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(above + np.log(KEEP_SCORE / (1 - KEEP_SCORE)), -500, 500)))


def _strength(weights: np.ndarray) -> Column:
    return sum((F.get("x", F.lit(i)) * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))


def _sums(rows: DataFrame, weights: np.ndarray, spread: np.ndarray) -> dict[bool, tuple[np.ndarray, ...]]:
    """For good and for bad texts: the number, feature sums and product sums of each group of equal strength."""
    many = len(weights)
    x = [F.get("x", F.lit(i)) / F.lit(float(s)) for i, s in enumerate(spread)]
    group = F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), _strength(weights / spread))) * PARTS)
    above = np.triu_indices(many)
    sums = rows.groupBy("good", group.alias("group")).agg(
        F.count("*"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in zip(*above)]
    ).collect()
    found = {}
    for good in (True, False):
        table = np.array([r[2:] for r in sums if r.good == good], float)
        products = np.zeros((len(table), many, many))
        products[:, above[0], above[1]] = products[:, above[1], above[0]] = table[:, 1 + many:]
        found[good] = table[:, 0], table[:, 1:1 + many], products
    return found


def _value_at(values: DataFrame, place: int) -> float:
    """The value ``v`` at a place, from 0, of the ascending order, found by counting ever smaller ranges."""
    low, high = values.agg(F.min("v"), F.max("v")).collect()[0]
    while low < high:
        part = F.floor((F.col("v") - low) / (high - low) * 1000)
        ranges = values.where(F.col("v").between(low, high)).groupBy(part.alias("part")).agg(
            F.count("*").alias("many"), F.min("v").alias("low"), F.max("v").alias("high"))
        for r in sorted(ranges.collect()):
            if place < r.many:
                low, high = r.low, r.high
                break
            place -= r.many
    return low


def fit_pairs(rows: DataFrame) -> PairwiseModel:
    """Fit strengths on all pairs of a good and a bad row; ``rows`` holds good and the features x.

    The cut is the quantile of strengths given by the share of bad labels. Without both
    kinds of labels nothing can be preferred: every text then scores above KEEP_SCORE.
    """
    size = len(FEATURES)
    first = rows.agg(
        F.count_if("good"), F.count_if(~F.col("good")), *[F.stddev_pop(F.get("x", F.lit(i))) for i in range(size)]
    ).collect()[0]
    if not first[0] or not first[1]:
        return PairwiseModel(np.zeros(size), -1.0)
    pairs = first[0] * first[1]
    spread = np.array(first[2:], float) + 1e-3
    weights = np.zeros(size)
    for _ in range(30):  # Newton steps on a convex loss
        sums = _sums(rows, weights, spread)
        (n, x, xx), (m, y, yy) = sums[True], sums[False]
        lost = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - y @ weights / m, -500, 500)))
        bend = lost * (1 - lost)
        slope = ((lost @ m) @ x - (n @ lost) @ y) / pairs - 1e-3 * weights
        mixed = x.T @ bend @ y
        curve = (np.tensordot(bend @ m, xx, 1) + np.tensordot(n @ bend, yy, 1) - mixed - mixed.T) / pairs
        step = np.linalg.solve(curve + 1e-3 * np.eye(size), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:  # the next step would be about the square of this one
            break
    weights = weights / spread
    strengths = rows.select(_strength(weights).alias("v"))
    below = _value_at(strengths, first[1] - 1)
    above = strengths.where(F.col("v") > below).agg(F.min("v")).collect()[0][0]
    return PairwiseModel(weights, (below + (below + 1 if above is None else above)) / 2)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality") -> PairwiseModel:
    """Learn from every labelled text.

    Labels other than 0 and 1, null ids and labels without a text are left out. Only the
    features of the texts are stored and compared, never the texts themselves.
    """
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
    chosen = usable.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good"))
    measured = docs.select(F.col(id_column).alias("id"), features(F.col(text_column)).alias("x"))
    return fit_pairs(pin(measured.join(chosen, "id").select("good", "x")))


def features(text: Column) -> Column:
    """``text_features`` of a text column."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measure(text)


def quality_score(text: Column, model: PairwiseModel) -> Column:
    """Score from 0 to 1 of each whole text; KEEP_SCORE and above is worth keeping.

    Null and empty texts are scored by their one feature, the absence of words.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.array([text_features(t.as_py()) for t in texts], float).reshape(-1, len(FEATURES))
        return pa.array(model.scores(table))

    return score(text)

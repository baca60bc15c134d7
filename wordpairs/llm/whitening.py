"""Whitening of embeddings: decorrelated components of unit variance.

Vectors are put on an integer grid, so their sums and deviations are exact. Their covariance
is summed in the tasks, around the exact mean. Its eigenvectors are first found in single
precision and then corrected by the refinement of Ogita and Aishima, which needs only matrix
products, here in extended precision. Each round about doubles the right digits. Where
eigenvalues lie too close together for that, the small problem within their own subspace
is solved apart, and the refinement goes on from there.

Only sums of the size of the covariance reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.stored import stored

COMPONENTS = 16
# A component is entry * GRID_STEPS, rounded down, plus GRID_ORIGIN.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
# Digits roughly double in each round, from 7 in single precision, so 4 are enough unless
# eigenvalues are clustered.
REFINEMENTS = 12


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    a = matrix.astype(np.longdouble) / scale
    x = np.linalg.eigh((matrix / scale).astype(np.float32))[1].astype(np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    for _ in range(REFINEMENTS):
        skew = unit - x.T @ x
        seen = x.T @ a @ x
        seen = (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(skew))
        # Gaps below this bound say nothing about which vector is which.
        bound = 2 * (np.linalg.norm((seen - np.diag(values)).astype(float)) + np.linalg.norm(skew.astype(float)))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= bound
        change = np.where(close, skew / 2, (seen + values[None, :] * skew) / np.where(close, 1, gaps))
        x = x + x @ change
        for group in _clusters(values, bound):
            own = x[:, group]
            middle = values[group].mean()
            inner = own.T @ (a @ own) - middle * (own.T @ own)
            x[:, group] = own @ np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(float))[1]
        if np.abs(change).max() < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def _clusters(values: np.ndarray, bound: float) -> list[np.ndarray]:
    """Groups of two or more eigenvalues, each within ``bound`` of the next."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > bound) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def on_grid(vector: Column) -> Column:
    """The vector on the integer grid; null when it is null or an entry is null or not finite."""
    finite = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    entries = F.transform(vector, lambda e: F.floor(e.cast("double") * GRID_STEPS).cast("long") + GRID_ORIGIN)
    return F.when(finite, entries)


def _rows(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all ``x`` of the arrays that ``part`` makes of some of them.

    Each task adds up its own; the cells of these sums are then added up by place.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = part(_rows(batch["x"]))
                total = one if total is None else total + one
        if total is not None:
            cells = total.reshape(-1)
            yield pa.record_batch([pa.array(np.arange(len(cells))), pa.array(cells)], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in cells.orderBy("cell").collect()])


@dataclasses.dataclass(frozen=True)
class Whitening:
    """What is learned from the distinct vectors: their number, sums and components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n * x minus the sums, exact in 64 bits."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.vectors / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from the column ``x`` of distinct vectors on the grid; None without any.

    Components without variance are left out, as nothing can scale them to one.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _summed(vectors, products, "double").reshape(len(sums), len(sums)) / n
    values, found = refined_eigenvectors((covariance + covariance.T) / 2)
    kept = np.flatnonzero(values > 1e-12 * max(values.max(initial=0.0), 0.0))[:components]
    model = Whitening(n, sums, values[kept], found[:, kept], float(np.trace(covariance)))
    if not len(kept):
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return white.T @ white

    seen = _summed(vectors, whitened_products, "double").reshape(len(kept), len(kept)) / n
    return dataclasses.replace(model, identity_error=float(np.abs(seen - np.eye(len(kept))).max()))


def _squared_length(rows: np.ndarray) -> list[int]:
    """The exact sum of squares of each row of 64-bit integers, which may pass 64 bits."""
    return (rows.astype(object) ** 2).sum(axis=1).tolist()


def whiten(rows: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the component of largest variance first.

    Columns: the id, component (from 1), n (distinct vectors), deviation (the squared distance
    from the mean, times n squared, exact), whitened, explained (the component's share of all
    variance) and identity_error (how far the whitened covariance is from the identity).
    Equal vectors count once in what is learned, and each row still gets its result. Rows whose
    vector is null, empty or of another length than most, or holds null or non-finite entries,
    are left out. Without a vector, or when all are equal, there are no rows.
    """
    placed = rows.select(F.col(id_column).alias("id"), on_grid(F.col(vector_column)).alias("x")).where("size(x) > 0")
    lengths = placed.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    placed = placed.where(F.size("x") == (lengths["size"] if lengths else 0))
    model = fit(stored(placed.select("x").distinct(), "distinct-vectors"), components)
    schema = (
        f"{id_column} {rows.schema[id_column].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    many = len(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch["x"])
            lengths = pa.array(map(str, _squared_length(model.deviations(x)))).cast(pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(x)), many))
            yield pa.record_batch(
                [
                    batch["id"].take(each),
                    pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * many, model.n)),
                    lengths.take(each),
                    pa.array(model.apply(x).reshape(-1)),
                    pa.array(np.tile(model.variances / model.total_variance, len(x))),
                    pa.array(np.full(len(x) * many, model.identity_error)),
                ],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return placed.mapInArrow(apply, schema)

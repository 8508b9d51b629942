"""Whiten embeddings: rotate them to their main directions and scale each to variance one.

The directions are the leading eigenvectors of the covariance of the vectors.
They are found without forming it, by subspace iteration: a small block of
directions is multiplied by the covariance again and again, which takes one pass
over the vectors each time. A Chebyshev polynomial of the covariance damps the
unwanted part of its spectrum much faster than plain powers do. After each
polynomial the block is made orthonormal (QR) and turned to the best
eigenvectors within it (Rayleigh-Ritz), until every wanted one is certified by
its residual.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.lineage import stored

#: Degree of the polynomial between two Rayleigh-Ritz steps.
DEGREE = 8


@dataclass
class Whitening:
    """``n`` vectors with the ``mean``; ``directions`` (one a column) by falling variance in
    ``variances``; ``total`` is the variance over all dimensions. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity."""

    n: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector is not null and holds finite numbers only."""
    vector = F.col(vector_col).cast("array<double>")
    kept = vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))
    return kept.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(0)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` (a flat array) over blocks of all vectors; only the sum reaches the Spark driver."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                added = part(_matrix(batch))
                total = added if total is None else total + added
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = vectors.select("vector").mapInArrow(of, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def _times_covariance(vectors: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The covariance of ``vectors`` times ``block``, in one pass."""

    def part(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return (centred.T @ (centred @ block)).ravel()

    return _summed(vectors, part).reshape(block.shape) / n


def _damp(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, edge: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``. It stays within one on
    eigenvalues from 0 to ``edge`` and grows fast above; it is scaled to be one at ``top``."""
    half = edge / 2
    scale = first = half / (top - half)
    before, now = block, (times(block) - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def fit(vectors: DataFrame, components: int = 8, spare: int = 24, tolerance: float = 1e-12, max_rounds: int = 40, seed: int = 1) -> Whitening | None:
    """Learn the whitening of ``vectors``, all of the same length (as :func:`usable` gives them).

    The block holds ``spare`` directions beyond the wanted ones: the more, the fewer passes.
    A direction is certified once the covariance moves it off itself by no more than
    ``tolerance`` times the largest variance; RuntimeError is raised if that takes over ``max_rounds``.
    There are fewer than ``components`` directions where the vectors do not vary in more; none for no vectors.
    """
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).take(2)
    if not lengths:
        return None
    if len(lengths) > 1:
        raise ValueError("vectors differ in length")
    length, n = lengths[0]
    if not length:
        return None
    mean = _summed(vectors, lambda rows: rows.sum(0)) / n
    # the second sum takes away what rounding left in the first
    first = mean
    rest, total = np.split(_summed(vectors, lambda rows: np.r_[(rows - first).sum(0), ((rows - first) ** 2).sum()]), [length])
    mean, total = mean + rest / n, float(total[0]) / n

    def times(block: np.ndarray) -> np.ndarray:
        return _times_covariance(vectors, n, mean, block)

    size = min(length, components + spare)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, size)))[0]
    for _ in range(max_rounds):
        moved = times(block)
        within = block.T @ moved
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, moved = block @ turn, moved @ turn
        wanted = min(components, int((values > 1e-12 * max(values[0], 0)).sum()))
        off = np.linalg.norm(moved - block * values, axis=0)[:wanted]
        if size == length or not wanted or off.max() <= tolerance * values[0]:
            break
        block = np.linalg.qr(_damp(times, block, max(values[-1], 1e-9 * values[0]), values[0]))[0]
    else:
        raise RuntimeError(f"not certified after {max_rounds} rounds: {off.max() / values[0]:.1e} of the largest variance")
    directions, variances = block[:, :wanted], values[:wanted]
    error = 0.0
    if wanted:
        spread = directions.T @ times(directions) / np.sqrt(np.outer(variances, variances))
        error = float(np.abs(spread - np.eye(wanted)).max())
    return Whitening(n, mean, directions, variances, total, error)


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened form of a vector column: one double for each direction of ``model``."""
    scaled = model.directions / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def of(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(rows.to_numpy()) - model.mean) @ scaled), dtype="object") if len(rows) else pd.Series([], dtype="object")

    return of(vector)


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", **options) -> tuple[DataFrame, Whitening | None]:
    """``vec_id``, ``vector`` and ``whitened`` of every usable row of ``vectors``, and the model behind it.

    The whitening is fitted to all usable vectors (see :func:`usable`; :func:`fit` takes the
    ``options``). Repeated rows count and come back each time. Without usable vectors the result
    has no rows and there is no model.
    """
    kept = stored(usable(vectors, id_col, vector_col), "vectors")
    model = fit(kept, components, **options)
    if model is None:
        return kept.withColumn("whitened", F.col("vector")).limit(0), None
    return kept.withColumn("whitened", whitened(F.col("vector"), model)), model

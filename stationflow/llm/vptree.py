"""Nearest neighbours by inner product with vantage-point trees, one per shard of vectors.

A vantage-point tree splits vectors by their distance from one of them. For a
query, the triangle inequality gives a lower bound for its distance to
everything in a subtree; subtrees beyond the nearest found so far are skipped.
``relax`` multiplies the bound: at 1 the search is exact, above it more is
skipped and a neighbour can be missed.

Largest inner products become smallest distances when every vector gets one more
component that lifts it to the length of the longest in its tree, and the query
gets a zero there.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.lineage import cut

#: Vectors that are compared with a query together.
LEAF = 512


def _largest(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores in each line; of equal scores those with the smallest row."""
    chosen = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(scores, chosen, 1).min(1, keepdims=True)
    tied = np.flatnonzero((scores >= least).sum(1) > k)
    chosen[tied] = np.lexsort((rows[tied], -scores[tied]), axis=1)[:, :k]
    return chosen


class VpTree:
    """A tree over the rows of ``vectors``; of more than ``k + 1`` equal vectors those with the smallest ids
    are kept, as the others cannot be among the ``k`` nearest of any query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        copies = pd.Series([v.tobytes() for v in vectors[order] + 0.0]).pipe(lambda s: s.groupby(s).cumcount()).to_numpy()
        order = order[copies <= k]
        # rows are in id order
        self.k, self.ids, self.vectors = k, ids[order], vectors[order].astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.square = float(squares.max())
        self.lifted = np.hstack([self.vectors, np.sqrt(np.maximum(0, self.square - squares))[:, None]])
        self.vantage: list[int] = []
        self.leaves: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self._split(np.arange(len(order)), [])

    def _split(self, rows: np.ndarray, path: list[tuple[int, float, float]]) -> None:
        """``path`` lists, for each vantage point above, the smallest and largest distance of the rows from it."""
        if len(rows) <= LEAF:
            self.leaves.append((rows, path))
            return
        middle = self.lifted[rows].mean(0)
        vantage = int(rows[((self.lifted[rows] - middle) ** 2).sum(1).argmax()])
        distance = np.sqrt(((self.lifted[rows] - self.lifted[vantage]) ** 2).sum(1))
        number = len(self.vantage)
        self.vantage.append(vantage)
        order = np.argsort(distance, kind="stable")
        for part in (order[: len(order) // 2], order[len(order) // 2 :]):
            self._split(rows[part], [*path, (number, distance[part[0]], distance[part[-1]])])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector id and inner product of the ``k`` nearest of each query."""
        queries = queries.astype(np.float64)
        n, k = len(queries), self.k
        reach = (queries**2).sum(1) + self.square
        to_vantage = np.sqrt(np.maximum(0, reach[:, None] - 2 * queries @ self.vectors[self.vantage].T))
        bounds = np.zeros((n, len(self.leaves)))
        for leaf, (_, path) in enumerate(self.leaves):
            for number, low, high in path:
                d = to_vantage[:, number]
                np.maximum(bounds[:, leaf], np.maximum(d - high, low - d), out=bounds[:, leaf])
        visits = np.argsort(bounds, axis=1, kind="stable")
        best, found = np.full((n, k), -np.inf), np.full((n, k), -1)
        for turn in range(len(self.leaves)):
            leaf = visits[:, turn]
            farthest = np.sqrt(np.maximum(0, reach - 2 * best.min(1)))
            live = relax * bounds[np.arange(n), leaf] <= farthest * (1 + 1e-9) + 1e-7
            if not live.any():
                break
            for one in np.unique(leaf[live]):
                asked, rows = np.flatnonzero(live & (leaf == one)), self.leaves[one][0]
                scores = queries[asked] @ self.vectors[rows].T
                scores[query_ids[asked][:, None] == self.ids[rows][None, :]] = -np.inf
                scores = np.hstack([best[asked], scores])
                which = np.hstack([found[asked], np.broadcast_to(rows, (len(asked), len(rows)))])
                order = _largest(scores, which, k)
                best[asked], found[asked] = np.take_along_axis(scores, order, 1), np.take_along_axis(which, order, 1)
        at, column = np.nonzero(best > -np.inf)
        rows, exact = found[at, column], np.zeros(len(at))
        for d in range(queries.shape[1]):  # in order, so that equal vectors score the same to the last bit
            exact += queries[at, d] * self.vectors[rows, d]
        return at, self.ids[rows], exact


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col("vector")
    kept = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return kept.where(F.col("vec_id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    shard_rows: int = 8192,
    block_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors with the
    largest inner product for each query, its own id left out; ties go to the smaller id.

    Vectors are spread over shards of about ``shard_rows``, each with a tree of its
    own. Queries go to every shard in blocks of about ``block_rows``, so a task holds
    one tree and one block whatever the number of either. Rows with a null id, or
    whose vector is null, all zero or has a null or non-finite component, take no
    part; only vectors of equal length are compared. Repeated rows count once, and a
    query id with several vectors asks with the smallest.
    """
    shared = cut(_usable(vectors, id_col, vector_col).dropDuplicates())
    asked = cut(_usable(queries, id_col, vector_col).groupBy("vec_id").agg(F.min("vector").alias("vector")))
    shards, blocks = (df.count() // size + 1 for df, size in ((shared, shard_rows), (asked, block_rows)))
    numbers = {"shard": F.sequence(F.lit(0), F.lit(shards - 1)), "block": F.sequence(F.lit(0), F.lit(blocks - 1))}

    def plant(rows: pd.DataFrame) -> pd.DataFrame:
        tree = VpTree(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()), k)
        return pd.DataFrame({"dim": rows["dim"].iloc[:1], "shard": rows["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})

    def search(trees: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = block["vec_id"].to_numpy()
        at, found, scores = pickle.loads(trees["tree"].iloc[0]).search(ids, np.stack(block["vector"].to_numpy()), relax)
        return pd.DataFrame({"query_id": ids[at], "vec_id": found, "score": scores})

    placed = shared.select("vec_id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).cast("int").alias("shard"))
    trees = cut(placed.groupBy("dim", "shard").applyInPandas(plant, "dim int, shard int, tree binary"))
    sent = asked.select("vec_id", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    key = ["dim", "shard", "block"]
    found = (
        trees.withColumn("block", F.explode(numbers["block"]))
        .groupBy(*key)
        .cogroup(sent.withColumn("shard", F.explode(numbers["shard"])).groupBy(*key))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

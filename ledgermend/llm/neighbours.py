"""Nearest vectors by inner product with vantage-point trees, one per shard.

One extra component gives all candidates the same length, which turns the
largest inner product into the smallest distance and lets the triangle
inequality prune.  A tree node is skipped if it lies further off than
``reach`` times the distance of the worst neighbour kept so far: at 1 the
search is exact, below that it is faster and may miss some.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermend.llm.common import store, with_row_id

NEIGHBOURS = 20
REACH = 0.9
SHARD_ROWS = 20_000
QUERY_ROWS = 20_000
LEAF_ROWS = 256


class VantageTree:
    """Splits points by their distance to a vantage point, half inside and half outside."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, draw: np.random.Generator):
        self.rows, self.halves = rows, ()
        if len(rows) <= LEAF_ROWS:
            return
        self.vantage = points[draw.choice(rows)]
        far = distances(points[rows], self.vantage[None])[:, 0]
        order = np.argsort(far, kind="stable")
        middle = len(rows) // 2
        self.halves = tuple((VantageTree(points, rows[part], draw), far[part[0]], far[part[-1]])
                            for part in (order[:middle], order[middle:]))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


# Inner products closer than this share of their size may be equal: different sums round differently.
ROUNDING = 1e-12


class Search:
    """The best ``k`` points of one shard for many queries at once.

    ``points`` and ``queries`` have the extra component; ``first`` orders
    points with equal inner products.
    """

    def __init__(self, points: np.ndarray, queries: np.ndarray, first: np.ndarray, k: int, reach: float):
        self.points, self.queries, self.first, self.reach = points, queries, first, reach
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)
        lengths = (queries * queries).sum(1) + (points[0] * points[0]).sum()
        self.lengths = lengths  # squared distance = lengths - 2 * score
        self.close = ROUNDING * lengths

    def visit(self, tree: VantageTree, asking: np.ndarray) -> None:
        if not tree.halves:
            self.take(tree.rows, asking)
            return
        off = distances(self.queries[asking], tree.vantage[None])[:, 0]
        inside = off <= tree.halves[0][2]
        for first, some in ((0, inside), (1, ~inside)):
            for half, near, end in (tree.halves[first], tree.halves[1 - first]):
                bound = np.maximum(near - off[some], off[some] - end)
                worst = self.lengths[asking[some]] - 2 * self.scores[asking[some]].min(1)
                # Rounding must not prune what lies exactly on the bound.
                open_ = bound <= self.reach * np.sqrt(np.maximum(worst, 0)) + 1e-6
                if open_.any():
                    self.visit(half, asking[some][open_])

    def take(self, rows: np.ndarray, asking: np.ndarray) -> None:
        """Keep the best of what was found and the points ``rows``; ties go by ``first``."""
        k = self.found.shape[1]
        scores = np.hstack([self.scores[asking], self.queries[asking] @ self.points[rows].T])
        points = np.hstack([self.found[asking], np.broadcast_to(rows, (len(asking), len(rows)))])
        best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        least = np.take_along_axis(scores, best, 1).min(1) - self.close[asking]
        tied = (scores >= least[:, None]).sum(1) > k
        for at in np.flatnonzero(tied & np.isfinite(least)):
            some = np.flatnonzero(scores[at] >= least[at])
            exact = (self.points[points[at, some]] * self.queries[asking[at]]).sum(1)
            best[at] = some[np.lexsort((self.first[points[at, some]], -exact))[:k]]
        self.scores[asking] = np.take_along_axis(scores, best, 1)
        self.found[asking] = np.take_along_axis(points, best, 1)


def search_shard(base: pd.DataFrame, asked: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
    """The ``k`` best rows of ``base`` for each row of ``asked``, by exact inner products.

    Equal vectors are one point of the tree; of each, the ``k + 1`` rows with the
    smallest ids suffice, as a query leaves out at most its own.
    """
    columns = ["query_row", "query_id", "row_id", "vec_id", "score"]
    if base.empty or asked.empty:
        return pd.DataFrame(columns=columns)
    base = base.sort_values(["vec_id", "row_id"])
    vectors = np.stack(base["vector"].to_numpy()).astype(np.float64)
    queries = np.stack(asked["vector"].to_numpy()).astype(np.float64)
    points, point = np.unique(vectors, axis=0, return_inverse=True)
    members = pd.Series(np.arange(len(base))).groupby(point.ravel()).head(k + 1)
    members = members.groupby(point.ravel()[members]).agg(list)
    squares = (points * points).sum(1)
    lifted = np.hstack([points, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])
    ids, rows, out = base["vec_id"].to_numpy(), base["row_id"].to_numpy(), []
    first = np.array([m[0] for m in members])  # rows are in the order of their ids
    search = Search(lifted, np.hstack([queries, np.zeros((len(queries), 1))]), first, min(k + 1, len(points)), reach)
    search.visit(VantageTree(lifted, np.arange(len(points)), np.random.default_rng(0)), np.arange(len(queries)))
    for query, row, query_id, found in zip(queries, asked["row_id"], asked["vec_id"], search.found):
        found = found[found >= 0]
        scores = (points[found] * query).sum(1)
        at = np.concatenate([members[p] for p in found])
        score = np.repeat(scores, [len(members[p]) for p in found])
        other = rows[at] != row
        at, score = at[other], score[other]
        best = np.lexsort((ids[at], -score))[:k]
        out.append(pd.DataFrame({"query_row": row, "query_id": query_id, "row_id": rows[at[best]],
                                 "vec_id": ids[at[best]], "score": score[best]}))
    return pd.concat(out)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(row_id, vec_id, vector)`` of rows whose vector can be compared."""
    rows = with_row_id(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                      F.col("embedding").cast("array<double>").alias("vector")))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad
                      & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, query_every: int = 20, k: int = NEIGHBOURS, reach: float = REACH,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each row whose vec_id is divisible by ``query_every`` its ``k`` nearest other rows.

    ``vectors (vec_id, embedding)`` is a table read from files whose vectors have
    one length.  Nearness is the inner product in double precision; ties go to the
    smaller vec_id.  Null, zero and non-finite vectors and null ids take no part.
    Returns query_id, rank (from 1), vec_id and score; fewer than ``k`` rows where
    fewer candidates exist.  A repeated row is a candidate of its own, and asks on
    its own.
    """
    rows = store(usable_vectors(vectors), "neighbour-vectors")
    asked = rows.where(F.col("vec_id") % query_every == 0)
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    base = rows.withColumn("shard", F.pmod(F.xxhash64("row_id"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asking = asked.withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        return search_shard(cell[~cell["asks"]], cell[cell["asks"]], k, reach)

    cells = base.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)))
    found = cells.groupBy("shard", "block").applyInPandas(
        search, "query_row long, query_id long, row_id long, vec_id long, score double")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

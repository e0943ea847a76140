"""Exact top-k search by inner product with two cover trees.

Spark deals queries and candidates into blocks and brings each pair of blocks together
once. A task indexes both blocks as cover trees and walks them side by side: a pair of
nodes is skipped when the largest inner product that their centres and covering radii
allow is below the worst kth score of the node's queries. The best rows of all blocks are
then merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.workspace import Workspace

LEAF = 64
MAX_CHILDREN = 32
TIGHTER = 0.7  # smaller balls are kept if their radii average less than this share of the whole
TILE = 1 << 20  # inner products taken at once
BLOCK = 1 << 15  # vectors of either side in one task
LEAST_BLOCK = 1 << 12  # smaller tables are not split further to occupy more cores


class CoverNode:
    """A ball around one of its points that covers all of them, and smaller balls inside.

    Points that lie in all directions have no smaller balls worth a look; such a node stays a
    leaf, however many points it has, and is compared in a few large matrix products.
    """

    def __init__(self, points: np.ndarray, squares: np.ndarray, rows: np.ndarray, centre: int = 0):
        """``points`` and their squared lengths are those of ``rows``; ``centre`` is a position among them."""
        def to(i: int) -> np.ndarray:
            return squares + squares[i] - 2 * (points @ points[i]).astype(float)

        self.rows, self.points, self.centre = rows, points, points[centre]
        distance, self.norm = to(centre), float(np.sqrt(squares[centre]))
        widest = float(distance.max())
        # Differences of large squares are rounded; the ball must cover its points all the same.
        self.radius = float(np.sqrt(max(widest, 0) + 1e-14 * len(self.centre) * squares.max()))
        self.leaf_radius, self.children = self.radius, []
        if len(rows) <= LEAF or widest <= 0:
            return
        # Farthest points first until all lie within half the radius of a child's centre.
        owner, centres = np.zeros(len(rows), np.int64), [centre]
        while distance.max() > widest / 4 and len(centres) < MAX_CHILDREN:
            centres.append(int(distance.argmax()))
            to_new = to(centres[-1])
            owner[to_new < distance] = len(centres) - 1
            distance = np.minimum(distance, to_new)
        members = [(np.flatnonzero(owner == i), c) for i, c in enumerate(centres)]
        if max(len(m) for m, _ in members) == len(rows):
            return
        inside = [CoverNode(points[m], squares[m], rows[m], int(np.searchsorted(m, c))) for m, c in members if len(m)]
        average = sum(c.leaf_radius * len(c.rows) for c in inside) / len(rows)
        if average < TIGHTER * self.radius:
            self.leaf_radius, self.children = average, inside


def dual_tree_search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(scores, ids, products): the best ``k`` points of each query but itself, -inf where missing.

    ``products`` counts the inner products taken in leaves, with centres as well as with points.
    """
    products = 0
    squares = [(side.astype(float) ** 2).sum(axis=1) for side in (queries, points)]
    lengths = np.sqrt(squares[0])
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: CoverNode, c: CoverNode) -> float:
        return raised(float(q.centre @ c.centre) + q.radius * c.norm + c.radius * q.norm + q.radius * c.radius)

    def raised(exact):
        return exact + 1e-9 * abs(exact) + 1e-6  # distances are rounded

    def keep_best(rows: np.ndarray, new: np.ndarray, names: np.ndarray) -> None:
        """Merge the products ``new`` of the queries ``rows`` with the points ``names`` into the best so far."""
        least = scores[rows, -1]
        if new.shape[1] > k + 1:  # one of the k + 1 best may be the query itself
            open_rows = np.flatnonzero(np.isneginf(least))
            least[open_rows] = np.partition(new[open_rows], -k - 1, axis=1)[:, -k - 1]
        row, column = np.nonzero(new >= least[:, None].astype(new.dtype))
        other = query_ids[rows[row]] != names[column]
        row, column = row[other], column[other]
        if not len(row):
            return
        useful, at = np.unique(row, return_inverse=True)
        of = np.concatenate([at, np.repeat(np.arange(len(useful)), k)])
        score = np.concatenate([new[row, column].astype(float), scores[rows[useful]].ravel()])
        name = np.concatenate([names[column], found[rows[useful]].ravel()])
        order = np.lexsort((name, -score, of))
        first = np.searchsorted(of[order], np.arange(len(useful)))
        best = order[first[:, None] + np.arange(k)]
        scores[rows[useful]], found[rows[useful]] = score[best], name[best]

    def compare(q: CoverNode, c: CoverNode) -> None:
        nonlocal products
        # The group may be wide, so each of its queries is first held against the ball alone.
        near = raised((q.points @ c.centre).astype(float) + lengths[q.rows] * c.radius) >= scores[q.rows, -1]
        rows, asked = q.rows[near], q.points[near]
        products += len(q.rows) + len(rows) * len(c.rows)
        wide = min(len(c.rows), TILE // 256)
        for i in range(0, len(rows), TILE // wide):
            part = slice(i, i + TILE // wide)
            for j in range(0, len(c.rows), wide):
                keep_best(rows[part], asked[part] @ c.points[j:j + wide].T, ids[c.rows[j:j + wide]])

    open_pairs = [(CoverNode(queries, squares[0], np.arange(len(queries))), CoverNode(points, squares[1], np.arange(len(points))))]
    while open_pairs:
        q, c = open_pairs.pop()
        if bound(q, c) < scores[q.rows, -1].min():
            continue
        if not q.children and not c.children:
            compare(q, c)
            continue
        split_query = q.children and (not c.children or q.radius > c.radius)
        pairs = [(x, c) for x in q.children] if split_query else [(q, x) for x in c.children]
        open_pairs += sorted(pairs, key=lambda pair: bound(*pair))  # the most promising is next
    return scores, found, products


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, the shorter ones ending in zeros."""
    inside = np.arange(width) < vectors.combine_chunks().value_lengths().to_numpy()[:, None]
    rows = np.zeros(inside.shape)
    rows[inside] = vectors.combine_chunks().flatten().to_numpy()
    return rows


def _search(k: int):
    def run(queries: pa.Table, points: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not queries.num_rows or not points.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        sides = [side["vector"] for side in (queries, points)]
        width = max(1, *(int(v.combine_chunks().value_lengths().to_numpy().max()) for v in sides))
        x, y = (_matrix(v, width) for v in sides)
        # Single precision is exact while no sum of products of whole numbers reaches 2**24.
        longest = [np.sqrt((side ** 2).sum(axis=1).max()) for side in (x, y)]
        if max(longest) ** 2 < 1 << 24:
            x, y = x.astype(np.float32), y.astype(np.float32)
        ids = queries["vec_id"].to_numpy()
        scores, found, _ = dual_tree_search(x, ids, y, points["vec_id"].to_numpy(), k)
        row, rank = np.nonzero(np.isfinite(scores))
        return pa.table([ids[row], found[row, rank], scores[row, rank].astype(np.int64)], names)
    return run


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); rows with a null or non-finite one are left out."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists("value", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("value"))
            .where(F.col("vec_id").isNotNull() & F.col("value").isNotNull()).where(finite)
            .select("vec_id", F.transform("value", lambda x: F.floor(x * F.lit(float(scale))).cast("double")).alias("vector")))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of each query row.

    ``vectors`` has vec_id and vector (array<double> of whole numbers); ``is_query`` marks
    the query rows. Equal scores rank by vec_id. Scores are exact while inner products stay
    below 2**53. Vectors of unequal length are compared as if the shorter ended in zeros.
    Rows that repeat a vec_id count once. With fewer other rows than ``k``, all are returned.
    """
    work = Workspace(vectors.sparkSession, "vector-search")
    rows = work.save(vectors.select("vec_id", "vector", is_query.alias("is_query")).dropDuplicates(["vec_id"]), "vectors")
    # Equal vectors score alike with every query, so only the k + 1 smallest ids of each can
    # be among the best: k, and one more because a query does not match itself.
    same = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("vec_id")
    points = work.save(rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
                       .select("vec_id", "vector"), "points")
    queries = rows.where("is_query").select("vec_id", "vector")
    size, cores = points.count(), vectors.sparkSession.sparkContext.defaultParallelism
    n_points = max(1, -(-size // BLOCK), min(cores, size // LEAST_BLOCK))
    n_queries = max(1, -(-queries.count() // BLOCK))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>"))))

    pairs = (dealt(queries, "q", n_queries, "p", n_points).groupBy("q", "p")
             .cogroup(dealt(points, "p", n_points, "q", n_queries).groupBy("q", "p"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))

"""Approximate nearest neighbours by collision counting.

Every vector is projected on a few dozen random directions, and for each
direction the projections are kept in sorted order. A query looks in a window
around its own projection on every direction; near vectors fall into most of the
windows, and those in enough of them are compared exactly. The windows widen step
by step, without another index, until the neighbours found are nearer than the
width stands for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.vectors import as_matrix, unit, usable_vectors

#: Random directions, and the share of windows in which a candidate must lie.
DIRECTIONS = 48
COLLISIONS = 0.6

#: Half a window's width for distance 1, in standard deviations of a projection.
HALF_WIDTH = 1.0

#: Distances between unit vectors that the windows stand for, step by step. After
#: the last one every vector is compared.
DISTANCES = np.array([0.1, 0.2, 0.4, 0.6, 0.8, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4])

#: Vectors in a block of the index, and queries in a block.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512


def directions(width: int, count: int = DIRECTIONS) -> np.ndarray:
    """Random directions as columns, at right angles as far as the width allows."""
    random = np.random.default_rng(7)
    turns = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(math.ceil(count / width))]
    return np.concatenate(turns, axis=1)[:, :count] * math.sqrt(width)


class BlockIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.units = ids, unit(vectors)
        self.directions = directions(vectors.shape[1])
        projected = self.units @ self.directions
        self.order = np.argsort(projected, axis=0, kind="stable").T.astype(np.intp).copy()
        self.sorted = np.sort(projected, axis=0).T.copy()

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
        """(query id, vector id, cosine) of up to k near vectors of each query."""
        queries = unit(queries)
        centres = queries @ self.directions
        reach = HALF_WIDTH * DISTANCES
        starts = np.stack([np.searchsorted(s, c[:, None] - reach) for s, c in zip(self.sorted, centres.T, strict=True)], 1)
        ends = np.stack([np.searchsorted(s, c[:, None] + reach, "right") for s, c in zip(self.sorted, centres.T, strict=True)], 1)
        needed = math.ceil(COLLISIONS * len(self.order))
        found = []
        for query_id, query, start, end in zip(query_ids, queries, starts, ends, strict=True):
            found += self._widen(query_id, query, start, end, needed, k)
        return found

    def _widen(self, query_id, query, starts, ends, needed, k):
        hits = np.zeros(len(self.ids), np.intp)
        compared = self.ids == query_id
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        left = right = starts[:, 0]
        for step in range(len(DISTANCES) + 1):
            if step < len(DISTANCES):
                start, end = starts[:, step], ends[:, step]
                entered = [order[x:y] for order, x, y in zip(self.order, start, left, strict=True)]
                entered += [order[x:y] for order, x, y in zip(self.order, right, end, strict=True)]
                hits += np.bincount(np.concatenate(entered), minlength=len(hits))
                left, right = start, end
                fresh = np.flatnonzero((hits >= needed) & ~compared)
            else:
                fresh = np.flatnonzero(~compared)
            compared[fresh] = True
            # Summed row by row, so that equal vectors have equal scores wherever they stand.
            cosines = (self.units[fresh] * query).sum(axis=1)
            ids, scores = np.concatenate([ids, self.ids[fresh]]), np.concatenate([scores, cosines])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k and step < len(DISTANCES) and 2 - 2 * scores[-1] <= DISTANCES[step] ** 2:
                break
        return [(query_id, *pair) for pair in zip(ids.tolist(), scores.tolist(), strict=True)]


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vectors found for each query, by largest cosine.

    ``embeddings`` and ``queries`` need vec_id and embedding; a query's own id is
    no candidate, and vectors without a direction take no part. A query is compared
    with the vectors of its own length. Returns query_id,
    rank (from 1; ties: the smaller id), vec_id and score. Vectors and queries
    meet in blocks of bounded size, each pair of blocks in a task of its own.
    """
    vectors, asked = usable_vectors(embeddings), usable_vectors(queries)
    n_vectors, n_queries = (
        max(1, math.ceil(rows.count() / size)) for rows, size in ((vectors, BLOCK_VECTORS), (asked, BLOCK_QUERIES))
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("long")
    vectors = vectors.withColumn("block", block(n_vectors)).withColumn("query_block", every(n_queries))
    asked = asked.withColumn("query_block", block(n_queries)).withColumn("block", every(n_vectors))

    def search(own: pa.Table, other: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(other):
            (ids, matrix), (query_ids, wanted) = (
                (t["vec_id"].to_numpy(), as_matrix(t["embedding"].combine_chunks())) for t in (own, other)
            )
            found = BlockIndex(ids, matrix).nearest(query_ids, wanted, k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    keys = ["length", "block", "query_block"]
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        vectors.groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )

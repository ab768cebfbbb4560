"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with a cosine of at least s are at most epsilon apart. Vectors
are laid on a grid of that width along the leading principal directions and
sorted by their cells, so that stretches of the sequence are compact in space.
Two stretches are joined recursively: a pair that is provably farther apart than
epsilon is skipped, a large one is halved, and a small one is compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.components import connected_components, smallest_labels
from waybill.llm.vectors import as_matrix, unit, usable_vectors
from waybill.session import stage

#: Least cosine of a link.
SIMILARITY = 0.95

#: Principal directions: for the grid, and for distances that rule out a pair.
GRID_DIRECTIONS, DIRECTIONS = 6, 16

#: Vectors that the directions are taken from, at most. They only decide how much
#: can be skipped, never which pairs are linked.
SAMPLE_VECTORS = 10_000

#: Vectors in a stretch that one task joins with another, and in one compared at once.
BLOCK_VECTORS, LEAF_VECTORS = 4096, 256

#: Slack for distances in single precision.
_SLACK = 1e-4


class StretchJoin:
    """Links between two stretches of the sequence (or within one)."""

    def __init__(self, units: np.ndarray, places: np.ndarray, similarity: float):
        self.units, self.places, self.similarity = units, places.astype(np.float32), similarity
        self.squares = (self.places**2).sum(axis=1)
        self.reach = 2 - 2 * similarity + _SLACK
        self.found: list[np.ndarray] = []

    def join(self, a: range, b: range) -> None:
        """Find the links between the places a and b; each pair once if a is b."""
        if a is not b:
            (low_a, high_a), (low_b, high_b) = (self._box(x) for x in (a, b))
            gap = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
            if (gap**2).sum() > self.reach:
                return
        if max(len(a), len(b)) <= LEAF_VECTORS:
            self._compare(a, b)
        elif a is b:
            first, last = a[: len(a) // 2], a[len(a) // 2 :]
            self.join(first, first)
            self.join(first, last)
            self.join(last, last)
        else:
            if len(a) < len(b):
                a, b = b, a
            self.join(a[: len(a) // 2], b)
            self.join(a[len(a) // 2 :], b)

    def _box(self, x: range) -> tuple[np.ndarray, np.ndarray]:
        own = self.places[x.start : x.stop]
        return own.min(axis=0), own.max(axis=0)

    def _compare(self, a: range, b: range) -> None:
        (left, left_sq), (right, right_sq) = (
            (self.places[x.start : x.stop], self.squares[x.start : x.stop]) for x in (a, b)
        )
        near = left_sq[:, None] + right_sq - 2 * (left @ right.T) <= self.reach
        i, j = np.nonzero(np.triu(near, 1) if a is b else near)
        if not len(i):
            return
        i, j = i + a.start, j + b.start
        linked = np.einsum("ij,ij->i", self.units[i], self.units[j]) >= self.similarity
        if linked.any():
            self.found.append(np.stack([i[linked], j[linked]]))


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """Directions of the largest spread, as columns, from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    if not len(sample):
        return np.zeros((0, 0))
    units = unit(as_matrix(sample["embedding"].combine_chunks()))
    return np.linalg.eigh(np.cov(units.T, bias=True).reshape(units.shape[1], -1))[1][:, ::-1][:, :DIRECTIONS]


def _in_grid_order(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """The vectors in the order of their grid cells, in numbered blocks."""

    def locate(batches):
        for batch in batches:
            if len(batch):
                places = unit(as_matrix(batch.column("embedding"))) @ axes
                cells = np.floor(places[:, :GRID_DIRECTIONS] / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array(list(m), pa.list_(t)) for m, t in ((cells, pa.int32()), (places, pa.float64())))],
                    names=[*batch.schema.names, "cells", "places"],
                )

    def number(batches):
        row = 0
        for batch in batches:
            blocks = (TaskContext.get().partitionId() << 32) + (row + np.arange(len(batch))) // BLOCK_VECTORS
            row += len(batch)
            kept = [c for c in batch.schema.names if c != "cells"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(blocks)], names=[*kept, "block"])

    columns = "vec_id long, copies long, embedding array<float>"
    columns = columns.replace("array<float>", vectors.schema["embedding"].dataType.simpleString())
    located = vectors.select("vec_id", "copies", "embedding").mapInArrow(
        locate, f"{columns}, cells array<int>, places array<double>"
    )
    # The id after the cells splits a crowded cell over several tasks.
    ordered = stage(located, "located").repartitionByRange("cells", "vec_id").sortWithinPartitions("cells", "vec_id")
    return stage(ordered.mapInArrow(number, f"{columns}, places array<double>, block long"), "grid-order")


def _near_blocks(ordered: DataFrame, dimensions: int, epsilon: float) -> DataFrame:
    """Pairs of blocks (a <= b) whose boxes are at most epsilon apart."""
    at = [F.col("places")[k] for k in range(dimensions)]
    boxes = stage(
        ordered.groupBy("block").agg(
            F.array(*map(F.min, at)).alias("low"), F.array(*map(F.max, at)).alias("high")
        ),
        "boxes",
    )
    cell = lambda side, more: F.floor(F.col(side)[0] / epsilon) + more
    one = boxes.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                       F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    other = boxes.select(F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                         F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    between = lambda x, y: F.zip_with(x, y, lambda p, q: F.greatest(p - q, F.lit(0.0)))
    gaps = F.zip_with(between("low_a", "high_b"), between("low_b", "high_a"), lambda p, q: p * p + q * q)
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x)
    return one.join(other, "cell").where((F.col("a") <= F.col("b")) & (apart <= epsilon**2 + _SLACK)).select("a", "b").distinct()


def near_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links and groups of the vectors with a cosine of at least ``similarity``.

    ``embeddings`` needs vec_id and embedding. Returns vec_id, n_links (other
    vectors linked with it), component_id (the smallest vec_id that links lead to,
    its own included) and kept (vec_id = component_id). Vectors without a
    direction have no links, and vectors of different lengths none with each other: each
    length, of which a table has few, is joined on its own. Equal vectors are compared once and counted as often
    as they occur; links are counted where they are found and never listed, so a
    large group gives no more rows than it has vectors.
    """
    vectors = stage(usable_vectors(embeddings), "vectors")
    lengths = [row["length"] for row in vectors.select("length").distinct().collect()] or [0]
    linked = reduce(DataFrame.union, [_link_vectors(vectors.where(F.col("length") == n), similarity) for n in lengths])
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _link_vectors(vectors: DataFrame, similarity: float) -> DataFrame:
    """vec_id, n_links and component_id of vectors of one length."""
    distinct = stage(
        vectors.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct"
    )
    epsilon = float(np.sqrt(2 - 2 * similarity))
    axes = principal_directions(vectors)
    ordered = _in_grid_order(distinct.withColumnRenamed("first_id", "vec_id"), axes, epsilon)
    pairs = stage(_near_blocks(ordered, axes.shape[1], epsilon), "block-pairs")

    def join(own: pa.Table, other: pa.Table) -> pa.Table:
        same = own["b"][0].as_py() == own["a"][0].as_py()
        both = pa.concat_tables([own] if same else [own, other])
        ids, copies = both["vec_id"].to_numpy(), both["copies"].to_numpy()
        units, places = (as_matrix(both[c].combine_chunks()) for c in ("embedding", "places"))
        work = StretchJoin(unit(units), places, similarity)
        first = range(len(own))
        work.join(first, first if same else range(len(own), len(both)))
        a, b = np.concatenate(work.found, axis=1) if work.found else np.zeros((2, 0), np.int64)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        roots = ids[smallest_labels(len(ids), a, b)[linked]]
        return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": roots})

    keys = ["a", "b"]
    columns = [*keys, "vec_id", "copies", "embedding", "places"]
    own, other = (
        ordered.join(pairs, F.col("block") == F.col(side)).select(*columns).toDF(*columns).groupBy(*keys) for side in keys
    )
    found = stage(
        own.cogroup(other)
        .applyInArrow(join, "vec_id long, links long, root long"),
        "vector-links",
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    described = (
        distinct.join(found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links")), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    return vectors.join(described, "embedding").select("vec_id", "n_links", "component_id")

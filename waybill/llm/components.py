"""Connected groups of linked rows, found by joins alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.session import stage


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node connected with it by the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _joined_in_task(batches):
    """Replace each batch of links by a star around the smallest id of each group in it."""
    for batch in batches:
        ids, ends = np.unique(np.stack([c.to_numpy() for c in batch.columns]), return_inverse=True)
        a, b = ends.reshape(2, -1)
        root = ids[smallest_labels(len(ids), a, b)]
        far = root != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(root[far])], names=["a", "b"])


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each row of ``node`` and ``other``: the smallest id among the node and its others."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """The group of every linked id: node and component (the group's smallest id).

    ``links`` has the long columns a and b; repeated links and links to itself do
    no harm, rows with a null are ignored. Ids without a link to another don't
    occur in the result.

    Links are first joined within each task. Then, in turn, every id hands its
    larger neighbours, then its smaller ones, to the smallest id it knows, until
    each group is a star around its smallest id. No step gives more than two links
    for each link before, repeated ones are dropped, and the number of rounds
    follows the logarithm of the longest chain.
    """
    edges = stage(links.select("a", "b").where("a <> b").mapInArrow(_joined_in_task, "a long, b long"), "links")
    while True:
        # In a finished star forest each id has one link to a root, and no root has one.
        ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("root")).union(edges.select("b", F.lit(0), F.lit(1)))
        state = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
        if state.where("up > 1 or up = 1 and root = 1").isEmpty():
            break
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        larger = (
            both.join(_smallest_neighbour(both), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("root").alias("other"))
        )
        smaller = larger.join(_smallest_neighbour(larger), "node")
        edges = stage(
            smaller.select(F.explode(F.array("node", "other")).alias("a"), F.col("root").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )

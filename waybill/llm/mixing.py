"""Mixing the sources of a corpus to target weights, without sorting documents.

Each source gets a share of all words. To take that many words from a source,
every document has a fixed place on a line of hash slots, and those before a
threshold are taken once more than the rest. The threshold comes from nested
histograms of words by slot: a coarse one finds the bucket in which the budget
ends, and only that bucket is counted again more finely. Everything is built-in
column functions; reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.session import stage

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: No document is taken more often than this.
MOST_COPIES = 3

#: Histogram levels, and bits of the slot that each adds.
LEVELS, LEVEL_BITS = 3, 12


def count_words(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_slot(key: Column) -> Column:
    """A document's fixed place among 2**36 slots."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - LEVELS * LEVEL_BITS)


def source_targets(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: source, source_size, target.

    The targets share all words by weight (sources in code point order, null
    last). A target stops at ``most`` times its source's size, and what that
    leaves over is shared again by weight among the others.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    # Where the common factor of the targets reaches ``full``, the source is used up.
    filling = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    turn = (F.row_number().over(named) - 1) % len(weights)
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full", F.col("limit") / F.col("weight"))
        .withColumn("lighter", F.sum("weight").over(everything) - F.sum("weight").over(filling))
        .withColumn(
            "capped",
            F.sum("limit").over(filling) + F.col("full") * F.col("lighter") <= F.sum("source_size").over(everything),
        )
        .withColumn("spent", F.sum(F.when(F.col("capped"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("shared", F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything))
        .withColumn("factor", (F.sum("source_size").over(everything) - F.col("spent")) / F.col("shared"))
        .select(
            "source",
            "source_size",
            F.when(F.col("capped"), F.col("limit")).otherwise(F.col("factor") * F.col("weight")).alias("target"),
        )
    )


def plan_mix(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often to take each source's documents.

    ``sized`` has source, size and slot of each document. Returns one stored row
    per source: source, source_size, target, copies (of every document) and
    threshold (documents with a lower slot are taken once more).
    """
    whole = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most))
    plan = stage(
        source_targets(sized, weights, most)
        .withColumn("copies", F.coalesce(whole, F.lit(0)).cast("long"))
        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in range(1, LEVELS + 1):
        finer = (LEVELS - level) * LEVEL_BITS
        within = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        edge = plan.select(F.col("source").alias("edge"), "prefix", "budget")
        same = F.col("source").eqNullSafe(F.col("edge")) & (
            F.shiftright("slot", finer + LEVEL_BITS) == F.col("prefix")
        )
        ends = (
            sized.join(edge, same)
            .groupBy("source", F.shiftright("slot", finer).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
            .withColumn("before", F.sum("words").over(within) - F.col("words"))
            .where("before <= budget")
            .groupBy("source")
            .agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("end"))
            .select(F.col("source").alias("edge"), "end")
        )
        left = F.col("budget") - F.col("end.before")
        # The last slot is one document, as a rule; take it where that ends nearer the budget.
        last = F.when(left * 2 >= F.col("end.words"), 1).otherwise(0) if level == LEVELS else F.lit(0)
        plan = stage(
            plan.join(ends, F.col("source").eqNullSafe(F.col("edge")), "left").select(
                "source",
                "source_size",
                "target",
                "copies",
                F.coalesce(left, F.lit(0.0)).alias("budget"),
                F.coalesce(F.col("end.bucket") + last, F.lit(0)).cast("long").alias("prefix"),
            ),
            "mix-level",
        )
    return plan.select("source", "source_size", "target", "copies", F.col("prefix").alias("threshold"))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id, source, size and slot of each document, stored for several passes."""
    return stage(
        documents.select(
            "doc_id", "source", count_words(F.col("text")).alias("size"), hash_slot(F.col("doc_id")).alias("slot")
        ),
        "document-sizes",
    )


def _with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    chosen = plan.withColumnRenamed("source", "planned_source")
    return (
        documents.join(chosen, F.col("source").eqNullSafe(F.col("planned_source")))
        .withColumn("copies", F.col("copies") + F.when(F.col("slot") < F.col("threshold"), 1).otherwise(0))
        .drop("planned_source", "threshold")
    )


def mix_sources(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many words the mix takes of each document.

    ``documents`` needs doc_id, text and source (other columns are ignored).
    Returns doc_id, source, size (words), source_size, target, copies and taken
    (copies times size). A document without words takes nothing; an empty table
    gives an empty result; rows with equal ids are taken or left together.
    """
    sized = measure(documents)
    return _with_copies(sized, plan_mix(sized, weights, most)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns."""
    plan = plan_mix(measure(documents), weights, most).select(
        F.col("source").alias("planned_source"), F.col("copies").alias("planned_copies"), "threshold"
    )
    slot = hash_slot(documents["doc_id"])
    copies = F.col("planned_copies") + F.when(slot < F.col("threshold"), 1).otherwise(0)
    return (
        documents.join(plan, documents["source"].eqNullSafe(F.col("planned_source")))
        .withColumn("planned_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[documents[c] for c in documents.columns])
    )

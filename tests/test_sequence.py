"""The skew-safe sequence operators against the plain window they replace."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill.operators.sequence import RANGE_COLUMN, assign_ranges, global_sequence, sequence_within


def hot_key_rows(n: int = 4000) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        # A third of the rows belong to one customer; dates repeat and some are NULL.
        key = "HOT" if i % 3 == 0 else f"C{rng.randrange(60):03d}"
        day = None if i % 97 == 0 else dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(40))
        ident = None if i % 211 == 0 else f"S{rng.randrange(10**6):07d}"
        rows.append((key, day, ident))
    rows += rows[:50]  # exact repeats
    return rows


def test_sequence_equals_window_with_hot_key(spark):
    df = spark.createDataFrame(hot_key_rows(), "k string, d date, i string")
    got = sequence_within(df, "k", ["d", "i"], "n", carry="d", carry_col="prev", ranges=12)
    order = [F.col("d").asc_nulls_first(), F.col("i").asc_nulls_first()]
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("n", F.row_number().over(w)).withColumn("prev", F.lag("d").over(w))
    cols = ["k", "n", "d", "i", "prev"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_number_of_ranges_does_not_change_the_result(spark):
    df = spark.createDataFrame(hot_key_rows(), "k string, d date, i string")
    split = sequence_within(df, "k", ["d", "i"], "n", carry="d", carry_col="prev", ranges=12)
    whole = sequence_within(df, "k", ["d", "i"], "n", carry="d", carry_col="prev", ranges=1)
    cols = ["k", "n", "d", "i", "prev"]
    assert split.select(*cols).exceptAll(whole.select(*cols)).count() == 0


def test_hot_key_spans_several_ranges(spark):
    df = spark.createDataFrame(hot_key_rows(), "k string, d date, i string")
    ranged = assign_ranges(df, ["k", "d", "i"], 12)
    assert ranged.where(F.col("k") == "HOT").select(RANGE_COLUMN).distinct().count() > 2
    assert ranged.count() == df.count()


def test_global_sequence_is_dense(spark):
    df = spark.createDataFrame([(f"name{i:04d}",) for i in range(500)], "name string")
    out = global_sequence(df, ["name"], "id", start=13, ranges=7).collect()
    ids = sorted((r["name"], r["id"]) for r in out)
    assert [i for _, i in ids] == list(range(13, 513))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, d date, i string")
    assert sequence_within(df, "k", ["d", "i"], "n", carry="d").count() == 0
    assert sequence_within(df, "k", ["d", "i"], "n", carry="d").count() == 0
    assert global_sequence(df, ["k"], "id").count() == 0

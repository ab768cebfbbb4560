"""Positions in an ordered sequence without putting a hot key in one task.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a customer holding a tenth of the fact table becomes a tenth of the job in
one task. :func:`sequence_within` splits the sort
order ``(key, order...)`` into contiguous ranges instead, so the hot key spans
many ranges:

1. a range exchange (``repartitionByRange`` with an explicit count, which
   adaptive execution never coalesces or splits) sends each row to its range;
   Spark samples the bounds (at most a million keys) and finds each row's
   range by binary search, for any number of ranges;
2. the rows are written once with their range index (the partition id), so
   every later pass and every recomputation after an executor loss sees the
   same ranges;
3. a window partitioned by ``(range, key)`` numbers rows locally and gives the
   previous row's value inside the range;
4. a per-(range, key) summary (count, last value) turns into offsets by a
   window over ranges, which holds one row per range of a key;
5. one equi-join on ``(range, key)`` adds the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill.session import stage

RANGE_COLUMN = "_seq_range"


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return max(1, int(ranges))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def assign_ranges(df: DataFrame, sort_cols: Sequence[str], ranges: int) -> DataFrame:
    """``df`` with ``_seq_range``: the index of its contiguous range of the
    ``sort_cols`` order (ascending, NULL first), written once so that it is
    fixed."""
    order = [F.col(c).asc_nulls_first() for c in sort_cols]
    ranged = df.repartitionByRange(ranges, *order).withColumn(RANGE_COLUMN, F.spark_partition_id())
    return stage(ranged, "sequence-ranges")


def sequence_within_small(
    df: DataFrame, key: str, order_by: Sequence[str], number_col: str, carry: str, carry_col: str
) -> DataFrame:
    """:func:`sequence_within` for keys with few rows each: one window, which needs no
    shuffle of its own if the rows of a key are together already."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.withColumns({number_col: F.row_number().over(w), carry_col: F.lag(carry).over(w)})


def sequence_within(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    number_col: str,
    carry: str | None = None,
    carry_col: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its ``key``, ordered by
    ``order_by`` ascending with NULL first, and optionally the value of
    ``carry`` on the row just before (NULL for the first row).

    Equals ``row_number()`` and ``lag(carry)`` over
    ``Window.partitionBy(key).orderBy(order_by)``; rows equal in key and order
    take consecutive positions in either order. ``key`` must be non-NULL.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    prev_col = carry_col or (f"previous_{carry}" if carry else None)
    ranged = assign_ranges(df, [key, *order_by], _range_count(df, ranges))
    w = Window.partitionBy(RANGE_COLUMN, key).orderBy(*order)
    local = ranged.withColumn("_seq_pos", F.row_number().over(w))
    if carry is not None:
        local = local.withColumn("_seq_prev", F.lag(carry).over(w))

    aggs = [F.count(F.lit(1)).alias("_seq_n")]
    if carry is not None:
        # The last row of the range in the sort order; struct comparison is
        # field by field with NULL first, as the sort is.
        aggs.append(F.max(F.struct(*[F.col(c) for c in order_by], F.col(carry).alias("_seq_v"))).alias("_seq_last"))
    summary = ranged.groupBy(RANGE_COLUMN, key).agg(*aggs)
    ws = Window.partitionBy(key).orderBy(RANGE_COLUMN)
    summary = summary.withColumn(
        "_seq_offset",
        F.coalesce(F.sum("_seq_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    keep = [RANGE_COLUMN, key, "_seq_offset"]
    if carry is not None:
        summary = summary.withColumn("_seq_carry_in", F.lag(F.col("_seq_last._seq_v")).over(ws))
        keep.append("_seq_carry_in")
    joined = local.join(summary.select(*keep), on=[RANGE_COLUMN, key], how="inner")
    out = joined.withColumn(number_col, (F.col("_seq_offset") + F.col("_seq_pos")).cast("int"))
    if carry is not None:
        out = out.withColumn(
            prev_col, F.when(F.col("_seq_pos") == 1, F.col("_seq_carry_in")).otherwise(F.col("_seq_prev"))
        )
    drop = [RANGE_COLUMN, "_seq_pos", "_seq_offset"] + (["_seq_prev", "_seq_carry_in"] if carry is not None else [])
    return out.drop(*drop)


def global_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    number_col: str,
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order_by`` order (NULL first).

    The distributed form of ``row_number()`` over an unpartitioned window: rows
    are split into ranges and numbered per range; only one count per range
    travels to the offsets, so no task sees more than its range.
    """
    ranged = assign_ranges(df, list(order_by), _range_count(df, ranges))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    local = ranged.withColumn("_seq_pos", F.row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(*order)))
    counts = ranged.groupBy(RANGE_COLUMN).agg(F.count(F.lit(1)).alias("_seq_n"))
    offsets = counts.withColumn(
        "_seq_offset",
        F.coalesce(
            F.sum("_seq_n").over(Window.orderBy(RANGE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(RANGE_COLUMN, "_seq_offset")
    # One row per range: bounded by the range count, so safe to broadcast.
    joined = local.join(F.broadcast(offsets), on=RANGE_COLUMN, how="inner")
    return joined.withColumn(
        number_col, (F.col("_seq_offset") + F.col("_seq_pos") + F.lit(start - 1)).cast("long")
    ).drop(RANGE_COLUMN, "_seq_pos", "_seq_offset")

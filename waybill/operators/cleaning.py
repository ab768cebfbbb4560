"""Cleaning steps of the ETL branch and load-time helpers.

The order matters and is kept by :func:`waybill.plans.etl.clean_shipments`:
deduplicate first, then normalise dates, then drop rows with missing keys or
invalid measures. Because the dedup runs first, an invalid copy of a shipment
can be the survivor and take the shipment with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill.operators.sequence import global_sequence

DATE_COLUMNS = ("shipment_date", "expected_delivery_date", "actual_delivery_date")
REQUIRED_KEYS = ("shipment_id", "customer_id", "warehouse_id")


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = ("shipment_id",),
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one row per distinct value of ``keys``; NULL keys form one group.

    Without ``order_by`` the survivor is the least row of its group, comparing
    the remaining columns left to right with NULL first. That choice is as cheap
    as an arbitrary one (one aggregate with map-side partial aggregation, so a
    hot key collapses before the shuffle) but makes reruns reproducible. With
    ``order_by`` the first row in that order survives, through ``row_number``
    which Spark limits per group before the shuffle.
    """
    keys = list(keys)
    columns = df.columns
    if order_by is None:
        rest = [c for c in columns if c not in keys]
        if not rest:
            return df.dropDuplicates(keys)
        survivor = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_survivor"))
        return survivor.select(*keys, *[F.col(f"_survivor.{c}").alias(c) for c in rest]).select(
            *columns
        )
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def normalize_dates(df: DataFrame, cols: Iterable[str] = DATE_COLUMNS, lenient: bool = False) -> DataFrame:
    """Coerce the date columns to DATE.

    A no-op on typed sources. On text, a malformed value raises (ANSI mode)
    unless ``lenient`` is set, in which case it becomes NULL.
    """
    convert = F.try_to_date if lenient else F.to_date
    out = {}
    for c in cols:
        if dict(df.dtypes)[c] == "date":
            out[c] = F.col(c)
        else:
            out[c] = convert(F.col(c))
    return df.withColumns(out)


def require_keys(df: DataFrame, cols: Iterable[str] = REQUIRED_KEYS) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL. An empty string is kept."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_valid_measures(df: DataFrame) -> DataFrame:
    """Keep rows with a positive weight and a non-negative cost (NULL fails)."""
    return df.where((F.col("package_weight_kg") > 0) & (F.col("shipping_cost") >= 0))


def with_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` does not supply.

    A column that is present keeps its values, explicit NULLs included, which
    is how a database column default behaves on insert.
    """
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Give every row a surrogate key ``start, start+1, ...`` in ``order_by``
    order (the load order of a dimension), with no gaps.

    The numbering is distributed over sampled ranges of the order, so no
    single task numbers the whole table.
    """
    return global_sequence(df, list(order_by), key, start=start)

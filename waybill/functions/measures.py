"""Aggregate measures of the performance marts, computed exactly.

Means and rates are rounded half away from zero to two places from the exact
ratio. Spark's ``avg`` of a decimal first rounds to 6 places, and decimal
division keeps only about 6 to 16, so rounding those again can be a cent off at
large row counts. Instead every ratio here is formed from exact integer sums
and counts and rounded with one integral division::

    round(n / d, p) = sign(n) * ((2 * 10^p * |n| + d) div (2 * d)) / 10^p

which is exact for any ``n`` and ``d > 0``. All measures are plain aggregate
expressions, so Spark computes them with partial (map-side) aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numer: Column, denom: Column, places: int, precision: int = 22) -> Column:
    """``numer / denom`` rounded half away from zero to ``places`` decimals.

    ``numer`` and ``denom`` must hold integral values. The result is
    ``decimal(precision, places)``; it is NULL when ``denom`` is 0 or NULL, or
    when ``numer`` is NULL.
    """
    n = numer.cast("decimal(38,0)")
    d = denom.cast("decimal(38,0)")
    two_scale = F.lit(2 * 10**places).cast("decimal(38,0)")
    units = F.call_function("div", two_scale * F.abs(n) + d, F.lit(2).cast("decimal(38,0)") * d)
    signed = F.when(n < 0, -units).otherwise(units)
    unit = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    value = (signed.cast("decimal(38,0)") * unit).cast(f"decimal({precision},{places})")
    return F.when(d > 0, value)


def cents(amount: Column) -> Column:
    """A decimal amount with two places as an exact integer number of hundredths."""
    return (amount * F.lit(100)).cast("decimal(38,0)")


def total_shipments() -> Column:
    """All rows, any status."""
    return F.count(F.lit(1))


def delivered_shipments() -> Column:
    """Rows whose status is exactly ``Delivered``."""
    return F.count_if(F.col("status") == F.lit("Delivered"))


def delayed_shipments() -> Column:
    """Rows delivered later than expected (decided by dates, not status)."""
    return F.count_if(F.col("is_delayed") == 1)


def cancelled_shipments() -> Column:
    return F.count_if(F.col("is_cancelled") == 1)


def avg_shipping_cost() -> Column:
    """Mean of non-NULL costs, cancelled rows included, to 2 places."""
    return _scaled_mean(F.col("shipping_cost"))


def _scaled_mean(amount: Column) -> Column:
    # The mean of amounts in hundredths is (sum in hundredths) / count; its value
    # to 2 places is that ratio to 0 places, divided by 100.
    total_cents = cents(F.sum(amount))
    count = F.count(amount)
    rounded_cents = rounded_ratio(total_cents, count, 0, precision=38)
    return (rounded_cents * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def total_shipping_cost() -> Column:
    """Sum of non-NULL costs, exact at 2 places; NULL over no values."""
    return F.sum(F.col("shipping_cost")).cast("decimal(22,2)")


def avg_delivery_delay_days() -> Column:
    """Mean signed delay over rows that have one, to 2 places; NULL if none do."""
    delay = F.col("delivery_delay_days")
    return rounded_ratio(F.sum(delay.cast("long")), F.count(delay), 2)


def delay_rate_pct() -> Column:
    """100 x delayed / delivered to 2 places; NULL when nothing is delivered.

    Late rows of any status over rows with status ``Delivered``, so it can
    exceed 100.
    """
    return rounded_ratio(F.lit(100) * delayed_shipments(), delivered_shipments(), 2)


def performance_measures() -> list[Column]:
    """The eight regional mart measures, named, in output order."""
    return [
        total_shipments().alias("total_shipments"),
        delivered_shipments().alias("delivered_shipments"),
        delayed_shipments().alias("delayed_shipments"),
        cancelled_shipments().alias("cancelled_shipments"),
        avg_shipping_cost().alias("avg_shipping_cost"),
        total_shipping_cost().alias("total_shipping_cost"),
        avg_delivery_delay_days().alias("avg_delivery_delay_days"),
        delay_rate_pct().alias("delay_rate_pct"),
    ]


PERFORMANCE_MEASURE_COLUMNS = [
    "total_shipments",
    "delivered_shipments",
    "delayed_shipments",
    "cancelled_shipments",
    "avg_shipping_cost",
    "total_shipping_cost",
    "avg_delivery_delay_days",
    "delay_rate_pct",
]


def missing_count(column: str) -> Column:
    """Rows where the joined attribute ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def rounded_ratio_sql(numer: str, denom: str, places: int, precision: int = 22) -> str:
    """The SQL (DuckDB dialect) of :func:`rounded_ratio` over integer expressions."""
    n = f"CAST({numer} AS HUGEINT)"
    d = f"CAST({denom} AS HUGEINT)"
    unit = f"CAST({Decimal(1).scaleb(-places):f} AS DECIMAL({places + 1},{places}))"
    units = f"(2 * {10**places} * abs({n}) + {d}) // (2 * {d})"
    return (
        f"CASE WHEN {d} > 0 THEN CAST(CAST(sign({n}) * {units} AS DECIMAL(38,0)) * {unit} "
        f"AS DECIMAL({precision},{places})) END"
    )


# The eight mart measures in SQL, over a relation with the enriched columns.
PERFORMANCE_MEASURES_SQL = f"""
    count(*) AS total_shipments,
    count(*) FILTER (WHERE status = 'Delivered') AS delivered_shipments,
    count(*) FILTER (WHERE is_delayed = 1) AS delayed_shipments,
    count(*) FILTER (WHERE is_cancelled = 1) AS cancelled_shipments,
    {rounded_ratio_sql("sum(shipping_cost) * 100", "100 * count(shipping_cost)", 2)} AS avg_shipping_cost,
    CAST(sum(shipping_cost) AS DECIMAL(22,2)) AS total_shipping_cost,
    {rounded_ratio_sql("sum(delivery_delay_days)", "count(delivery_delay_days)", 2)} AS avg_delivery_delay_days,
    {rounded_ratio_sql("100 * count(*) FILTER (WHERE is_delayed = 1)",
                       "count(*) FILTER (WHERE status = 'Delivered')", 2)} AS delay_rate_pct"""

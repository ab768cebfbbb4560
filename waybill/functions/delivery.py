"""Per-row delivery metrics as Column expressions.

All arithmetic is in whole calendar days (``datediff``), NULLs propagate, and no
value is clamped: an early delivery has a negative delay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTUAL = "actual_delivery_date"
EXPECTED = "expected_delivery_date"
SHIPPED = "shipment_date"


def delivery_days() -> Column:
    """Days from shipment to actual delivery; NULL while undelivered."""
    return F.datediff(F.col(ACTUAL), F.col(SHIPPED))


def delay_days() -> Column:
    """Days from expected to actual delivery; negative when early."""
    return F.datediff(F.col(ACTUAL), F.col(EXPECTED))


def on_time_flag() -> Column:
    """NULL while undelivered, 1 when actual <= expected, otherwise 0.

    An actual date with a NULL expected date is 0, so this is not a boolean cast.
    """
    actual = F.col(ACTUAL)
    return (
        F.when(actual.isNull(), F.lit(None).cast("int"))
        .when(actual <= F.col(EXPECTED), F.lit(1))
        .otherwise(F.lit(0))
    )


def shipping_cost_per_kg() -> Column:
    """Cost over weight when the weight is positive, else NULL.

    decimal(12,2) / decimal(10,2) is decimal(25,13) in Spark, rounded half away
    from zero at the 13th place.
    """
    weight = F.col("package_weight_kg")
    return F.when(weight > 0, F.col("shipping_cost") / weight)


def shipment_year() -> Column:
    return F.year(F.col(SHIPPED))


def shipment_month() -> Column:
    return F.month(F.col(SHIPPED))


def delivery_delay_days() -> Column:
    """The mart's name for the signed delay in days."""
    return F.datediff(F.col(ACTUAL), F.col(EXPECTED))


def is_delayed() -> Column:
    """1 when delivered later than expected, otherwise 0; never NULL."""
    return F.when(F.col(ACTUAL) > F.col(EXPECTED), F.lit(1)).otherwise(F.lit(0))


def is_cancelled() -> Column:
    """1 when the status is exactly ``Cancelled``, otherwise 0; never NULL."""
    return F.when(F.col("status") == F.lit("Cancelled"), F.lit(1)).otherwise(F.lit(0))


def etl_metrics() -> dict[str, Column]:
    """The six derived columns of the ETL branch, in output order."""
    return {
        "delivery_days": delivery_days(),
        "delay_days": delay_days(),
        "on_time_flag": on_time_flag(),
        "shipping_cost_per_kg": shipping_cost_per_kg(),
        "shipment_year": shipment_year(),
        "shipment_month": shipment_month(),
    }


def mart_flags() -> dict[str, Column]:
    """The three derived columns of the mart branch, in output order."""
    return {
        "delivery_delay_days": delivery_delay_days(),
        "is_delayed": is_delayed(),
        "is_cancelled": is_cancelled(),
    }

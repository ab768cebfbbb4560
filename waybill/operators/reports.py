"""Aggregate reports over shipments and their top-k views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (all stored rows).

    The counts are unioned into one plan, so they run as one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def carrier_performance(processed: DataFrame) -> DataFrame:
    """Per carrier name: exact total cost and unrounded mean delay.

    Every unmatched or NULL carrier falls into one NULL-name group.
    """
    return processed.groupBy("carrier_name").agg(
        F.sum("shipping_cost").cast("decimal(22,2)").alias("total_shipping_cost"),
        F.avg("delay_days").alias("avg_delay_days"),
    )


def regional_performance(processed: DataFrame) -> DataFrame:
    """Per destination region: total cost (a sum), mean delay, on-time rate.

    The on-time rate is the mean of the 0/1 flag over rows with an actual
    delivery date, so it is not ``1 - delay rate``.
    """
    return processed.groupBy("destination_region").agg(
        F.sum("shipping_cost").cast("decimal(22,2)").alias("shipping_cost"),
        F.avg("delay_days").alias("avg_delay_days"),
        F.avg("on_time_flag").alias("on_time_rate"),
    )


def _numbered(top: DataFrame, order, name: str) -> DataFrame:
    # ``top`` is already limited to k rows, so one task numbers them.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_carriers(report: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` carriers with the highest total cost; ties by name, NULL last."""
    order = [F.col("total_shipping_cost").desc_nulls_last(), F.col("carrier_name").asc_nulls_last()]
    top = report.orderBy(*order).limit(n)
    return _numbered(top, order, "rank").select(
        "rank", "carrier_name", "total_shipping_cost", "avg_delay_days"
    )


def first_regions(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` regions of the regional report, region ascending, NULL first."""
    order = [F.col("destination_region").asc_nulls_first()]
    top = report.orderBy(*order).limit(n)
    return _numbered(top, order, "position").select(
        "position", "destination_region", "shipping_cost", "avg_delay_days", "on_time_rate"
    )


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows in full, untruncated."""
    df.show(n, truncate=False)

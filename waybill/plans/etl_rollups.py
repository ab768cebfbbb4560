"""ETL-branch reports and quality counts without building the processed rows.

Every figure below is a sum over the processed rows. A cleaned shipment stands for
as many of them as its keys match dimension rows (one where none matches, since the
joins are left joins), so the cleaned rows are weighted by that number and summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions import delivery
from waybill.operators import joins
from waybill.plans.etl import clean_shipments
from waybill.sources.tables import Sources


def _matches(dim: DataFrame, key: str, name_col: str, prefix: str) -> DataFrame:
    """Per key: matching rows and matching rows whose name is NULL."""
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count_if(F.col(name_col).isNull()).alias(f"{prefix}_null"),
        )
    )


def _rows(prefix: str) -> Column:
    # Processed rows per cleaned row from one dimension: its matches, or 1.
    return F.coalesce(F.col(f"{prefix}_rows"), F.lit(1))


def _missing(prefix: str) -> Column:
    # Processed rows with a NULL name from one dimension: 1 when unmatched,
    # else the matches whose name is NULL.
    return F.when(F.col(f"{prefix}_rows").isNull(), F.lit(1)).otherwise(F.col(f"{prefix}_null"))


def processed_counts(sources: Sources) -> DataFrame:
    """One row: processed rows and the rows with a missing customer, warehouse
    or carrier name, as the quality report counts them."""
    w = _matches(sources.warehouses, "warehouse_id", "warehouse_name", "_w")
    k = _matches(sources.carriers, "carrier_id", "carrier_name", "_k")
    keyed = clean_shipments(sources.shipments).join(w, "warehouse_id", "left").join(k, "carrier_id", "left")
    per_customer = keyed.groupBy("customer_id").agg(
        F.sum(_rows("_w") * _rows("_k")).alias("_all"),
        F.sum(_missing("_w") * _rows("_k")).alias("_miss_w"),
        F.sum(_rows("_w") * _missing("_k")).alias("_miss_k"),
    )
    joined = per_customer.join(_matches(sources.customers, "customer_id", "customer_name", "_c"), "customer_id", "left")

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0)).cast("long")

    return joined.agg(
        total(F.col("_all") * _rows("_c")).alias("processed_rows"),
        total(F.col("_all") * _missing("_c")).alias("missing_customers"),
        total(F.col("_miss_w") * _rows("_c")).alias("missing_warehouses"),
        total(F.col("_miss_k") * _rows("_c")).alias("missing_carriers"),
    )


def quality_report(sources: Sources) -> DataFrame:
    """Source rows, processed rows and the three missing-reference counts."""
    source_rows = sources.shipments.count()
    counts = processed_counts(sources)
    return counts.select(F.lit(source_rows).cast("long").alias("source_rows"), "*")


def _report_rollup(sources: Sources, key: str, sums: dict[str, Column]) -> DataFrame:
    """Sums of per-row amounts over the processed rows, per ``key``."""
    rows = clean_shipments(sources.shipments).withColumns(delivery.etl_metrics())
    if key == "carrier_name":
        rows = joins.with_joined_rows(rows, sources.customers, sources.warehouses)
        rows = joins.join_dimension(rows, sources.carriers, "carrier_id", {key: key})
    else:
        rows = joins.with_joined_rows(rows, sources.customers, sources.warehouses, sources.carriers)
    return rows.groupBy(key).agg(*[F.sum(expr * F.col("joined_rows")).alias(name) for name, expr in sums.items()])


def _mean(total: str, rows: str) -> Column:
    # A mean over no rows is NULL (never a division by zero).
    return F.when(F.col(rows) > 0, F.col(total).cast("double") / F.col(rows).cast("double"))


def carrier_performance(sources: Sources) -> DataFrame:
    """Per carrier name over the processed rows: total cost and mean delay."""
    delay = F.col("delay_days")
    sums = _report_rollup(
        sources,
        "carrier_name",
        {
            "_cost": F.col("shipping_cost"),
            "_delay": delay.cast("long"),
            "_delayed_rows": F.when(delay.isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        },
    )
    return sums.select(
        "carrier_name",
        F.col("_cost").cast("decimal(22,2)").alias("total_shipping_cost"),
        _mean("_delay", "_delayed_rows").alias("avg_delay_days"),
    )


def regional_performance(sources: Sources) -> DataFrame:
    """Per destination region over the processed rows: total cost, mean delay,
    on-time rate."""
    delay, flag = F.col("delay_days"), F.col("on_time_flag")
    sums = _report_rollup(
        sources,
        "destination_region",
        {
            "_cost": F.col("shipping_cost"),
            "_delay": delay.cast("long"),
            "_delayed_rows": F.when(delay.isNotNull(), F.lit(1)).otherwise(F.lit(0)),
            "_on_time": flag.cast("long"),
            "_flagged_rows": F.when(flag.isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        },
    )
    return sums.select(
        "destination_region",
        F.col("_cost").cast("decimal(22,2)").alias("shipping_cost"),
        _mean("_delay", "_delayed_rows").alias("avg_delay_days"),
        _mean("_on_time", "_flagged_rows").alias("on_time_rate"),
    )


def processed_rows_by_region(sources: Sources) -> DataFrame:
    """Processed rows per destination region."""
    sums = _report_rollup(sources, "destination_region", {"_rows": F.lit(1)})
    return sums.select("destination_region", F.col("_rows").cast("long").alias("etl_rows"))

"""Analysis queries over the raw shipments.

Where a query groups by a coarse key after joining a dimension, the fact rows
are aggregated per join key first and the dimension joined to that small
aggregate: a key matching k dimension rows still counts k times, but no fact
row crosses the network and a hot customer becomes a single row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill.functions.measures import cents, rounded_ratio


def top_customers(shipments: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most stored shipment rows, to spot hot keys.

    ``share`` is the customer's rows over all rows with a customer id; the name
    is given only when exactly one distinct name matches the id.
    """
    keyed = shipments.where(F.col("customer_id").isNotNull())
    per_customer = keyed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("shipments"))
    order = [F.col("shipments").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    # One scalar: the number of rows with a customer id.
    total = keyed.count()
    # ``top`` holds at most n rows, so it is the broadcast side of every join:
    # only the customers rows of those n ids are read past the semi-join.
    candidates = customers.join(F.broadcast(top.select("customer_id")), on="customer_id", how="left_semi")
    names = candidates.groupBy("customer_id").agg(
        F.min("customer_name").alias("_lo"),
        F.max("customer_name").alias("_hi"),
    )
    one_name = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    named = ranked.join(F.broadcast(names), on="customer_id", how="left")
    return named.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        one_name.alias("customer_name"),
        "shipments",
        (F.col("shipments").cast("double") / F.lit(float(total) if total else None).cast("double")).alias("share"),
    )


def carrier_cost_per_kg(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cost per kilogram by carrier and service level over valid rows.

    NULL and unknown carrier ids form one group with NULL id, name and level.
    """
    valid = shipments.where((F.col("package_weight_kg") > 0) & (F.col("shipping_cost") >= 0))
    per_id = valid.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("package_weight_kg").alias("_kg"),
        F.sum("shipping_cost").alias("_cost"),
    )
    dim = carriers.select(
        F.col("carrier_id").alias("_cid"),
        F.col("carrier_id").alias("dim_carrier_id"),
        "carrier_name",
        "service_level",
    )
    joined = per_id.join(dim, per_id["carrier_id"] == dim["_cid"], "left")
    grouped = joined.groupBy(
        F.col("dim_carrier_id").alias("carrier_id"), "carrier_name", "service_level"
    ).agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_kg").cast("decimal(20,2)").alias("total_weight_kg"),
        F.sum("_cost").cast("decimal(22,2)").alias("total_shipping_cost"),
    )
    return grouped.withColumn(
        "cost_per_kg",
        rounded_ratio(cents(F.col("total_shipping_cost")), cents(F.col("total_weight_kg")), 4, precision=20),
    )


def customer_region_flows(shipments: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipment rows from each customer home region to each destination region."""
    per_key = shipments.groupBy("customer_id", "destination_region").agg(F.count(F.lit(1)).alias("_n"))
    dim = customers.select("customer_id", F.col("region").alias("customer_region"))
    joined = per_key.join(dim, on="customer_id", how="left")
    return joined.groupBy("customer_region", "destination_region").agg(
        F.sum("_n").cast("long").alias("shipments")
    )


def daily_shipment_volume(shipments: DataFrame) -> DataFrame:
    """Rows and exact total cost per shipment day and status."""
    return shipments.groupBy("shipment_date", "status").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("shipping_cost").cast("decimal(22,2)").alias("total_shipping_cost"),
    )


def overdue_backlog(shipments: DataFrame, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Distinct rows past their expected date with no actual date, as of ``as_of``.

    Cancelled rows (status exactly ``Cancelled``) are not overdue. The filter
    runs before the distinct, so only candidate rows are shuffled.
    """
    day = F.lit(as_of).cast("date")
    overdue = shipments.where(
        F.col("actual_delivery_date").isNull()
        & F.col("expected_delivery_date").isNotNull()
        & (F.col("expected_delivery_date") < day)
        & ~F.col("status").eqNullSafe(F.lit("Cancelled"))
    ).distinct()
    return overdue.select(
        "shipment_id",
        "customer_id",
        "carrier_id",
        "status",
        "expected_delivery_date",
        F.datediff(day, F.col("expected_delivery_date")).alias("days_overdue"),
    )


def approx_delivery_quantiles(shipments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transit days per carrier.

    ``percentile_approx`` keeps a mergeable sketch per group, so it combines
    map-side; ``accuracy`` 10,000 bounds the rank error to 1/10,000 of the rows.
    """
    transit = shipments.where(
        F.col("shipment_date").isNotNull() & F.col("actual_delivery_date").isNotNull()
    ).select("carrier_id", F.datediff("actual_delivery_date", "shipment_date").alias("_days"))
    q = F.percentile_approx("_days", [0.5, 0.9, 0.99], accuracy)
    out = transit.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(
        "carrier_id",
        "rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_distinct_customers(shipments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct customers per region.

    ``rsd`` 0.01 puts the 5% error bound at five standard errors.
    """
    return shipments.groupBy("destination_region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("distinct_customers"),
    )


def service_level_performance(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Transit time and on-time share per carrier service level.

    NULL and unknown carrier ids fall into the NULL service level.
    """
    actual = F.col("actual_delivery_date")
    both = F.col("shipment_date").isNotNull() & actual.isNotNull()
    per_id = shipments.groupBy("carrier_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(actual).alias("_delivered"),
        F.sum(F.when(both, F.datediff(actual, "shipment_date")).cast("long")).alias("_days"),
        F.count_if(both).alias("_timed"),
        F.count_if(actual.isNotNull() & F.col("expected_delivery_date").isNotNull()
                   & (F.col("expected_delivery_date") >= actual)).alias("_on_time"),
    )
    dim = carriers.select(F.col("carrier_id").alias("_cid"), "service_level")
    joined = per_id.join(dim, per_id["carrier_id"] == dim["_cid"], "left")
    grouped = joined.groupBy("service_level").agg(
        F.sum("_rows").cast("long").alias("shipments"),
        F.sum("_delivered").cast("long").alias("delivered_rows"),
        F.sum("_days").alias("_days"),
        F.sum("_timed").alias("_timed"),
        F.sum("_on_time").alias("_on_time"),
    )
    return grouped.select(
        "service_level",
        "shipments",
        "delivered_rows",
        F.when(F.col("_timed") > 0, F.col("_days").cast("double") / F.col("_timed").cast("double")).alias(
            "avg_delivery_days"
        ),
        F.when(
            F.col("delivered_rows") > 0,
            F.col("_on_time").cast("double") / F.col("delivered_rows").cast("double"),
        ).alias("on_time_rate"),
    )


def customer_history_summary(shipments: DataFrame) -> DataFrame:
    """Per customer: rows, first and last shipment date, mean gap in days.

    In date order with NULL first, the rows with a date form one run, so the
    gaps between consecutive dated rows add up to ``last - first`` and there
    are one fewer of them than dated rows. The mean gap is therefore an
    aggregate, with no window: a customer holding a tenth of all rows costs no
    more than any other, as partial aggregation combines it map-side.
    """
    dated = F.col("shipment_date")
    per = shipments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.min(dated).alias("first_shipment_date"),
        F.max(dated).alias("last_shipment_date"),
        F.count(dated).alias("_dated"),
    )
    gap = F.datediff("last_shipment_date", "first_shipment_date").cast("double") / (
        F.col("_dated") - 1
    ).cast("double")
    return per.select(
        "customer_id",
        "shipments",
        "first_shipment_date",
        "last_shipment_date",
        F.when(F.col("_dated") >= 2, gap).alias("avg_gap_days"),
    )


def branch_reconciliation(enriched: DataFrame, processed: DataFrame) -> DataFrame:
    """Rows per destination region behind the mart and behind the ETL reports.

    NULL is a region of its own on both sides (null-safe join of two small
    per-region aggregates).
    """
    mart = enriched.groupBy("destination_region").agg(F.count(F.lit(1)).alias("mart_rows"))
    etl = processed.groupBy("destination_region").agg(F.count(F.lit(1)).alias("etl_rows"))
    return reconcile_region_counts(mart, etl)


def reconcile_region_counts(mart: DataFrame, etl: DataFrame) -> DataFrame:
    """Full outer join of per-region ``mart_rows`` and ``etl_rows``; NULL is a
    region of its own; a region missing on one side counts 0 there."""
    etl = etl.withColumnRenamed("destination_region", "_region")
    joined = mart.join(etl, mart["destination_region"].eqNullSafe(etl["_region"]), "full_outer")
    region = F.when(F.col("mart_rows").isNotNull(), F.col("destination_region")).otherwise(F.col("_region"))
    out = joined.select(
        region.alias("destination_region"),
        F.coalesce("mart_rows", F.lit(0)).cast("long").alias("mart_rows"),
        F.coalesce("etl_rows", F.lit(0)).cast("long").alias("etl_rows"),
    )
    return out.withColumn("difference", F.col("mart_rows") - F.col("etl_rows"))


def late_deliveries_by_route(shipments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer home region and destination region: delivered rows (with an
    actual date), late rows (actual later than expected) and the late share,
    to see whether lateness follows the customer or the route.

    Every stored row counts (repeats kept); a customer id matching k customer
    rows counts k times. The fact is aggregated per (customer, destination)
    before the customer join.
    """
    actual = F.col("actual_delivery_date")
    per_key = shipments.groupBy("customer_id", "destination_region").agg(
        F.count(actual).alias("_delivered"),
        F.count_if(actual > F.col("expected_delivery_date")).alias("_late"),
    )
    dim = customers.select("customer_id", F.col("region").alias("customer_region"))
    grouped = per_key.join(dim, on="customer_id", how="left").groupBy("customer_region", "destination_region").agg(
        F.sum("_delivered").cast("long").alias("delivered_rows"),
        F.sum("_late").cast("long").alias("late_rows"),
    )
    return grouped.withColumn(
        "late_share",
        F.when(F.col("delivered_rows") > 0, F.col("late_rows").cast("double") / F.col("delivered_rows").cast("double")),
    )


def carrier_daily_on_time(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier and shipment day: rows, delivered rows and the on-time share
    of delivered rows (actual not later than expected), to spot carrier
    incidents. Unknown and NULL carrier ids form the NULL-carrier group."""
    actual = F.col("actual_delivery_date")
    per_key = shipments.groupBy("carrier_id", "shipment_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(actual).alias("_delivered"),
        F.count_if(actual <= F.col("expected_delivery_date")).alias("_on_time"),
    )
    dim = carriers.select(F.col("carrier_id").alias("_cid"), F.col("carrier_id").alias("dim_carrier_id"), "carrier_name")
    joined = per_key.join(dim, per_key["carrier_id"] == dim["_cid"], "left")
    grouped = joined.groupBy(F.col("dim_carrier_id").alias("carrier_id"), "carrier_name", "shipment_date").agg(
        F.sum("_rows").cast("long").alias("shipments"),
        F.sum("_delivered").cast("long").alias("delivered_rows"),
        F.sum("_on_time").cast("long").alias("on_time_rows"),
    )
    return grouped.withColumn(
        "on_time_rate",
        F.when(F.col("delivered_rows") > 0, F.col("on_time_rows").cast("double") / F.col("delivered_rows").cast("double")),
    )

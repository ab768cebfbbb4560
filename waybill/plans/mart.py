"""The mart branch: staging views, the enriched table, the regional mart and
its data tests.

The mart reads the raw tables, never the ETL branch's cleaned output, so
duplicates and invalid rows count in it. Models are built in dependency order;
a failure in one stops the later ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import delivery, measures
from waybill.operators import joins
from waybill.sources import sinks
from waybill.sources.tables import Sources


def stg_shipments(shipments: DataFrame) -> DataFrame:
    """Every raw shipment row and column: no filter, no dedup."""
    return shipments.select(*schemas.SHIPMENT_COLUMNS)


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "email", "city", "region", "created_at")


def stg_carriers(carriers: DataFrame) -> DataFrame:
    """Carrier id and name; the service level is left out."""
    return carriers.select("carrier_id", "carrier_name")


def stg_warehouses(warehouses: DataFrame) -> DataFrame:
    """Warehouse id, name and region; the capacity is left out."""
    return warehouses.select("warehouse_id", "warehouse_name", "region")


def enrich_shipments(
    shipments: DataFrame,
    customers: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
) -> DataFrame:
    """Raw shipments with customer, warehouse and carrier names and the delay and
    cancellation flags; 20 columns. Unmatched keys give NULL attributes and a
    key matching k dimension rows gives k rows."""
    joined = joins.join_uneven_dimension(
        shipments,
        customers,
        "customer_id",
        {"customer_name": "customer_name", "city": "customer_city", "region": "customer_region"},
    )
    joined = joins.join_dimension(
        joined,
        warehouses,
        "warehouse_id",
        {"warehouse_name": "warehouse_name", "region": "warehouse_region"},
    )
    joined = joins.join_dimension(joined, carriers, "carrier_id", {"carrier_name": "carrier_name"})
    return joined.withColumns(delivery.mart_flags()).select(*schemas.ENRICHED_COLUMNS)


def shipments_enriched(sources: Sources) -> DataFrame:
    """The enriched table from the staging models of the four raw tables."""
    return enrich_shipments(
        stg_shipments(sources.shipments),
        stg_customers(sources.customers),
        stg_warehouses(sources.warehouses),
        stg_carriers(sources.carriers),
    )


def performance_by(enriched: DataFrame, *keys: str) -> DataFrame:
    """The eight mart measures per distinct value of ``keys`` (NULL its own group)."""
    return enriched.groupBy(*keys).agg(*measures.performance_measures())


def order_mart(mart_rows: DataFrame) -> DataFrame:
    """The mart's presentation order: region ascending, NULL last."""
    return mart_rows.orderBy(F.col("destination_region").asc_nulls_last())


def performance_mart(enriched: DataFrame) -> DataFrame:
    """Delivery performance per destination region, region ascending, NULL last."""
    return order_mart(performance_by(enriched, "destination_region"))


def monthly_regional_trend(enriched: DataFrame) -> DataFrame:
    """The mart measures per destination region and calendar month of shipment."""
    with_month = enriched.withColumns(
        {"shipment_year": F.year("shipment_date"), "shipment_month": F.month("shipment_date")}
    )
    return performance_by(with_month, "destination_region", "shipment_year", "shipment_month")


def carrier_region_performance(enriched: DataFrame) -> DataFrame:
    """The mart measures per (carrier id, carrier name, destination region)."""
    return performance_by(enriched, "carrier_id", "carrier_name", "destination_region")


def warehouse_performance(enriched: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The mart measures per origin warehouse id as stored in the shipments,
    with the warehouse's name, region and capacity and shipments per capacity.

    The measures are aggregated first; the warehouse attributes are attached
    to the small aggregate afterwards.
    """
    return attach_warehouse(performance_by(enriched, "warehouse_id"), warehouses)


def performance_rollup(sources: Sources, keys: dict[str, Column], with_carrier_name: bool = False) -> DataFrame:
    """The eight mart measures over the enriched rows, grouped by ``keys``
    (expressions over shipment columns, plus ``carrier_name`` when
    ``with_carrier_name``), without building the enriched rows.

    Every measure is a sum of per-row amounts, so each shipment row counts as many
    times as the joins would repeat it (:func:`joins.with_joined_rows`). The one
    shuffle moves partial sums per grouping key.
    """
    rows = stg_shipments(sources.shipments).withColumns(delivery.mart_flags()).withColumns(keys)
    names = list(keys)
    if with_carrier_name:
        rows = joins.with_joined_rows(rows, sources.customers, sources.warehouses)
        rows = joins.join_dimension(rows, sources.carriers, "carrier_id", {"carrier_name": "carrier_name"})
        names.append("carrier_name")
    else:
        rows = joins.with_joined_rows(rows, sources.customers, sources.warehouses, sources.carriers)
    n, cost, delay = F.col("joined_rows"), F.col("shipping_cost"), F.col("delivery_delay_days")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")

    sums = rows.groupBy(*names).agg(
        F.sum(n).alias("total_shipments"),
        total(F.col("status") == F.lit("Delivered")).alias("delivered_shipments"),
        total(F.col("is_delayed") == 1).alias("delayed_shipments"),
        total(F.col("is_cancelled") == 1).alias("cancelled_shipments"),
        F.sum(cost * n).alias("_cost"),
        total(cost.isNotNull()).alias("_cost_n"),
        F.sum(delay.cast("long") * n).alias("_delay"),
        total(delay.isNotNull()).alias("_delay_n"),
    )
    cents = measures.rounded_ratio(measures.cents(F.col("_cost")), F.col("_cost_n"), 0, precision=38)
    return sums.select(
        *names,
        "total_shipments",
        "delivered_shipments",
        "delayed_shipments",
        "cancelled_shipments",
        (cents * F.lit(Decimal("0.01"))).cast("decimal(22,2)").alias("avg_shipping_cost"),
        F.col("_cost").cast("decimal(22,2)").alias("total_shipping_cost"),
        measures.rounded_ratio(F.col("_delay"), F.col("_delay_n"), 2).alias("avg_delivery_delay_days"),
        measures.rounded_ratio(
            F.lit(100) * F.col("delayed_shipments"), F.col("delivered_shipments"), 2
        ).alias("delay_rate_pct"),
    )


def regional_mart(sources: Sources) -> DataFrame:
    """The regional mart from the source tables by :func:`performance_rollup`."""
    return order_mart(performance_rollup(sources, {"destination_region": F.col("destination_region")}))


def monthly_regional_rollup(sources: Sources) -> DataFrame:
    """The mart measures per destination region and month of shipment."""
    return performance_rollup(
        sources,
        {
            "destination_region": F.col("destination_region"),
            "shipment_year": F.year("shipment_date"),
            "shipment_month": F.month("shipment_date"),
        },
    )


def carrier_region_rollup(sources: Sources) -> DataFrame:
    """The mart measures per carrier id, carrier name and destination region."""
    out = performance_rollup(
        sources,
        {"carrier_id": F.col("carrier_id"), "destination_region": F.col("destination_region")},
        with_carrier_name=True,
    )
    return out.select("carrier_id", "carrier_name", "destination_region", *measures.PERFORMANCE_MEASURE_COLUMNS)


def warehouse_rollup(sources: Sources) -> DataFrame:
    """The mart measures per origin warehouse with its attributes."""
    per = performance_rollup(sources, {"warehouse_id": F.col("warehouse_id")})
    return attach_warehouse(per, sources.warehouses)


def attach_warehouse(per_warehouse: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Name, region and capacity of each warehouse id, and shipments per capacity."""
    attrs = warehouses.select(
        "warehouse_id", "warehouse_name", F.col("region").alias("warehouse_region"), "capacity"
    )
    out = per_warehouse.join(attrs, on="warehouse_id", how="left")
    return out.select(
        "warehouse_id",
        "warehouse_name",
        "warehouse_region",
        "capacity",
        *measures.PERFORMANCE_MEASURE_COLUMNS,
        F.try_divide(F.col("total_shipments").cast("double"), F.col("capacity").cast("double")).alias(
            "shipments_per_capacity"
        ),
    )


@dataclass
class Models:
    """The published models of one build."""

    stg_shipments: DataFrame
    stg_customers: DataFrame
    stg_carriers: DataFrame
    stg_warehouses: DataFrame
    int_shipments_enriched: DataFrame
    fct_shipment_performance: DataFrame


def build_models(spark: SparkSession, sources: Sources, database: str | None = None) -> Models:
    """Publish the four staging views, store the enriched table, store the mart.

    Both stored tables are replaced in full, so a rerun after a stop gives the
    same tables. Later models read the published earlier ones.
    """
    prefix = f"{database}." if database else ""
    stg = {
        "stg_shipments": stg_shipments(sources.shipments),
        "stg_customers": stg_customers(sources.customers),
        "stg_carriers": stg_carriers(sources.carriers),
        "stg_warehouses": stg_warehouses(sources.warehouses),
    }
    views = {name: sinks.materialize(df, name, "view") for name, df in stg.items()}
    enriched = enrich_shipments(
        views["stg_shipments"], views["stg_customers"], views["stg_warehouses"], views["stg_carriers"]
    )
    enriched_table = sinks.materialize(enriched, f"{prefix}int_shipments_enriched", "table")
    mart_table = sinks.materialize(
        performance_by(enriched_table, "destination_region"), f"{prefix}fct_shipment_performance", "table"
    )
    return Models(
        stg_shipments=views["stg_shipments"],
        stg_customers=views["stg_customers"],
        stg_carriers=views["stg_carriers"],
        stg_warehouses=views["stg_warehouses"],
        int_shipments_enriched=enriched_table,
        fct_shipment_performance=mart_table,
    )


# The eleven declared data tests: (model, column, test).
MODEL_TESTS = (
    ("stg_shipments", "shipment_id", "not_null"),
    ("stg_shipments", "shipment_id", "unique"),
    ("stg_shipments", "customer_id", "not_null"),
    ("stg_customers", "customer_id", "not_null"),
    ("stg_customers", "customer_id", "unique"),
    ("int_shipments_enriched", "shipment_id", "not_null"),
    ("int_shipments_enriched", "shipment_id", "unique"),
    ("int_shipments_enriched", "is_delayed", "not_null"),
    ("int_shipments_enriched", "is_cancelled", "not_null"),
    ("fct_shipment_performance", "destination_region", "not_null"),
    ("fct_shipment_performance", "destination_region", "unique"),
)


def _model_results_per_test(model: str, df: DataFrame, not_null: list[str], unique: list[str]) -> DataFrame:
    """The results of one model's tests, one aggregate per unique test."""

    def row(column: str, test: str, failures: Column) -> list[Column]:
        return [F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                failures.cast("long").alias("failures")]

    parts = [df.agg(*row(c, "not_null", F.count_if(F.col(c).isNull()))) for c in not_null]
    for c in unique:
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(repeated.agg(*row(c, "unique", F.count_if(F.col("_n") > 1))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _model_results(model: str, df: DataFrame, tests: list[tuple[str, str]]) -> DataFrame:
    """The results of one model's tests from one pass over the model.

    With a unique test on column ``u``, the rows are grouped by ``u`` once
    (partial aggregation first): each group's row count gives the repeated
    values, the NULL group gives ``u``'s not-null failures, and per-group NULL
    counts of the other tested columns add up to their failures. So a model
    that is a join (the enriched table) is computed once, not once per test.
    """
    not_null = [c for c, t in tests if t == "not_null"]
    unique = [c for c, t in tests if t == "unique"]
    if len(unique) != 1:
        return _model_results_per_test(model, df, not_null, unique)
    u = unique[0]
    others = [c for c in not_null if c != u]
    groups = df.groupBy(u).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(others)],
    )
    failures = {
        (u, "unique"): F.count_if(F.col(u).isNotNull() & (F.col("_rows") > 1)),
        (u, "not_null"): F.coalesce(F.sum(F.when(F.col(u).isNull(), F.col("_rows"))), F.lit(0)),
    }
    for i, c in enumerate(others):
        failures[(c, "not_null")] = F.coalesce(F.sum(f"_null_{i}"), F.lit(0))
    stats = groups.agg(*[expr.cast("long").alias(f"_f{i}") for i, expr in enumerate(failures.values())])
    index = {key: i for i, key in enumerate(failures)}
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(model).alias("model"),
                    F.lit(c).alias("column_name"),
                    F.lit(t).alias("test"),
                    F.col(f"_f{index[(c, t)]}").alias("failures"),
                )
                for c, t in tests
                if (c, t) in index
            ]
        )
    )
    return stats.select(rows.alias("_t")).select("_t.*")


def run_model_tests(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared test: ``model, column_name, test, failures, passed``.

    ``not_null`` counts NULL rows; ``unique`` counts distinct non-NULL values
    held by more than one row. Each model's tests come from one pass over it.
    """
    by_model: dict[str, list[tuple[str, str]]] = {}
    for model, column, test in MODEL_TESTS:
        by_model.setdefault(model, []).append((column, test))
    parts = [_model_results(model, models[model], tests) for model, tests in by_model.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("passed", F.col("failures") == 0)


def lazy_models(sources: Sources) -> dict[str, DataFrame]:
    """The four tested models as unpublished DataFrames."""
    enriched = shipments_enriched(sources)
    return {
        "stg_shipments": stg_shipments(sources.shipments),
        "stg_customers": stg_customers(sources.customers),
        "int_shipments_enriched": enriched,
        "fct_shipment_performance": performance_by(enriched, "destination_region"),
    }


def published_models(models: Models) -> dict[str, DataFrame]:
    """The four tested models as published by :func:`build_models`."""
    return {
        "stg_shipments": models.stg_shipments,
        "stg_customers": models.stg_customers,
        "int_shipments_enriched": models.int_shipments_enriched,
        "fct_shipment_performance": models.fct_shipment_performance,
    }

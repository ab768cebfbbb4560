"""The ETL job with a quarantine: sound shipments are published, bad rows set aside.

:func:`waybill.plans.etl.run_etl` refuses everything when a single row is bad. Here
every distinct row gets a reason or none, the rows with one go to a quarantine
table, and the ETL job runs on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waybill import schemas
from waybill.plans import etl
from waybill.session import stage
from waybill.sources import sinks
from waybill.sources.tables import Sources


def judge_shipments(sources: Sources) -> DataFrame:
    """Each distinct shipment row with its stored ``copies`` and the first ``reason``
    against publishing it: ``missing_key``, ``invalid_measure``,
    ``missing_reference``, ``conflicting_versions``, or NULL for a sound row."""
    shipments = sources.shipments.select(*schemas.SHIPMENT_COLUMNS)
    # One shuffle by id brings both the copies and the versions of a shipment together.
    rows = shipments.repartition("shipment_id").groupBy(*schemas.SHIPMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    dimensions = {
        "customer_id": sources.customers,
        "warehouse_id": sources.warehouses,
        "carrier_id": sources.carriers,
    }
    for key, dim in dimensions.items():
        # Few keys are unknown. They are written out, so that Spark plans the join by their true size.
        unknown = stage(shipments.select(key).distinct().join(dim, key, "left_anti"), f"unknown-{key}")
        rows = rows.join(unknown.where(F.col(key).isNotNull()).withColumn(f"_{key}", F.lit(True)), key, "left")

    def any_null(*columns: str) -> Column:
        return F.greatest(*[F.col(c).isNull() for c in columns])

    valid = (F.col("package_weight_kg") > 0) & (F.col("shipping_cost") >= 0)
    unknown_key = F.coalesce(*[F.col(f"_{key}") for key in dimensions], F.lit(False))
    own_reason = (
        F.when(any_null("shipment_id", "customer_id", "warehouse_id"), "missing_key")
        .when(~F.coalesce(valid, F.lit(False)), "invalid_measure")
        .when(any_null(*dimensions) | unknown_key, "missing_reference")
    )
    rows = rows.withColumn("reason", own_reason)
    versions = F.count_if(F.col("reason").isNull()).over(Window.partitionBy("shipment_id"))
    # A version with a reason of its own keeps that one.
    conflict = F.when(F.col("_versions") > 1, "conflicting_versions")
    return rows.withColumn("_versions", versions).select(
        *schemas.SHIPMENT_COLUMNS, "copies", F.coalesce("reason", conflict).alias("reason")
    )


def run_with_quarantine(spark: SparkSession, sources: Sources, output_path: str, quarantine_table: str) -> DataFrame:
    """Replace ``quarantine_table`` with the bad rows, then publish the sound ones
    under ``output_path`` by the ETL job, gate and reports included. Returns every
    distinct row with its copies and reason."""
    judged = stage(judge_shipments(sources), "judged-shipments")
    sinks.materialize(judged.where("reason is not null"), quarantine_table, "table")
    sound = Sources(
        shipments=judged.where("reason is null").select(*schemas.SHIPMENT_COLUMNS),
        customers=sources.customers.dropDuplicates(["customer_id"]),
        warehouses=sources.warehouses,
        carriers=sources.carriers,
    )
    etl.run_etl(spark, sound, output_path)
    return judged

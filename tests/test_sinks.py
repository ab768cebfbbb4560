"""Sink round trips: partitioned Parquet, CSV, managed tables, views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixtures import golden_sources, shipments_df
from waybill import schemas
from waybill.operators import cleaning
from waybill.plans import etl
from waybill.sources import flat_csv, sinks


def test_partitioned_round_trip_and_empty_region(spark, tmp_path):
    rows = [
        ("A", "CUST000001", "WH021", 7, "2026-01-05", "2026-01-08", None, "In Transit", "1.00", "1.00", ""),
        ("B", "CUST000001", "WH021", 7, "2026-01-06", "2026-01-08", None, "In Transit", "1.00", "1.00", None),
        ("C", "CUST000001", "WH021", 7, None, "2026-01-08", None, "In Transit", "1.00", "1.00", " North "),
    ]
    processed = etl.processed_shipments(golden_sources(spark, rows))
    out = str(tmp_path / "p")
    sinks.write_partitioned(processed, out)
    back = sinks.read_partitioned(spark, out)
    assert back.columns == schemas.PROCESSED_COLUMNS
    regions = sorted((r["destination_region"] or "<null>", r["shipment_year"]) for r in back.collect())
    assert regions == [(" North ", None), ("<null>", 2026), ("<null>", 2026)]


def test_partition_filters_prune_directories(spark, tmp_path):
    out = str(tmp_path / "p")
    sinks.write_partitioned(etl.processed_shipments(golden_sources(spark)), out)
    query = sinks.read_partitioned(spark, out).where(F.col("destination_region") == "North")
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(destination_region" in plan
    assert query.count() == 4


def test_csv_round_trip_with_awkward_text(spark, tmp_path):
    s = golden_sources(spark)
    # Made-up text with a comma, a quote, a line break and padding.
    rows = [
        ("Q1", "CUST,1", "WH021", 7, "2026-01-05", "2026-01-08", None, 'say "hi"', "1.50", "-1.00", "line\nbreak"),
        ("Q2", "", "WH021", 99, "2026-01-05", "2026-01-08", "2026-01-09", " padded ", "2.00", "3.00", None),
    ]
    out = str(tmp_path / "csv")
    flat_csv.export_flat_csv(shipments_df(spark, rows), s.carriers, out)
    back = {r["shipment_id"]: r for r in flat_csv.read_flat_csv(spark, out).collect()}
    assert back["Q1"]["customer_id"] == "CUST,1"
    assert back["Q1"]["status"] == 'say "hi"'
    assert back["Q1"]["destination_region"] == "line\nbreak"
    assert back["Q1"]["actual_delivery_date"] is None
    assert back["Q1"]["package_weight_kg"] == "1.50" and back["Q1"]["shipping_cost"] == "-1.00"
    assert back["Q1"]["carrier"] == "Heron Cargo"
    assert back["Q2"]["customer_id"] is None and back["Q2"]["carrier"] is None
    assert back["Q2"]["status"] == " padded "
    header = next(p for p in (tmp_path / "csv").glob("part-*.csv")).read_text().splitlines()[0]
    assert header.split(",") == schemas.FEED_FIELDS


def test_managed_table_load_and_created_at_default(spark):
    database = "waybill_test_customer_load"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    customers = spark.createDataFrame([("C1", "n", None, None, None)], "customer_id string, customer_name string, email string, city string, region string")
    load_time = dt.datetime(2026, 1, 1, 12, 0)
    with_default = cleaning.with_defaults(customers, {"created_at": F.lit(load_time).cast("timestamp_ntz")})
    sinks.load_managed_table(spark, with_default, f"{database}.customers", schemas.CUSTOMERS)
    assert spark.table(f"{database}.customers").first()["created_at"] == load_time
    explicit = spark.createDataFrame([("C2", "m", None, None, None, None)], schemas.CUSTOMERS)
    sinks.load_managed_table(spark, cleaning.with_defaults(explicit, {"created_at": F.lit(load_time)}), f"{database}.customers", schemas.CUSTOMERS)
    rows = spark.table(f"{database}.customers").collect()
    assert [(r["customer_id"], r["created_at"]) for r in rows] == [("C2", None)]


def test_fact_load_keeps_every_row(spark, tmp_path):
    database = "waybill_test_fact_load"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{tmp_path}/db'")
    rows = [(f"S{i}", "C", "W", 1, None, None, None, "Delivered", None, None, "North") for i in range(25)]
    df = spark.createDataFrame(rows, schemas.SHIPMENTS).coalesce(1)
    sinks.load_managed_table(spark, df, f"{database}.shipments", schemas.SHIPMENTS)
    assert len(list((tmp_path / "db" / "shipments").glob("part-*"))) == 1
    assert spark.table(f"{database}.shipments").exceptAll(df).count() == 0
    assert spark.table(f"{database}.shipments").count() == 25


def test_views_and_tables(spark):
    s = golden_sources(spark)
    view = sinks.materialize(s.carriers.select("carrier_id"), "waybill_test_view", "view")
    assert view.count() == 4
    spark.sql("CREATE DATABASE IF NOT EXISTS waybill_test_models")
    assert sinks.materialize(s.carriers, "waybill_test_models.carriers_copy", "table").count() == 4
    sinks.materialize(s.carriers.limit(2), "waybill_test_models.carriers_copy", "table")
    assert spark.table("waybill_test_models.carriers_copy").count() == 2


def test_csv_files_stay_small_enough_to_be_read_whole(spark, tmp_path):
    s = golden_sources(spark)
    out = str(tmp_path / "csv")
    flat_csv.export_flat_csv(s.shipments.coalesce(1), s.carriers, out, records_per_file=3)
    assert len(list((tmp_path / "csv").glob("part-*.csv"))) == 3
    assert flat_csv.read_flat_csv(spark, out).count() == 7

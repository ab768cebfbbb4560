"""Jobs over shipments of which one customer holds a large share; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from fixtures import GOLDEN_CUSTOMERS, golden_sources, shipments_df
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from waybill import schemas
from waybill.operators import joins
from waybill.plans import etl, quarantine
from waybill.session import shared_dir
from waybill.sources.tables import Sources


def uneven_sources(spark) -> Sources:
    """Half of 1200 shipments belong to one customer, the others to 300; two customers are stored twice."""
    s = golden_sources(spark)
    rows = []
    for i in range(1200):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=i * 7 % 90)
        customer = "BIG" if i % 2 else f"C{i % 600:03d}"
        rows.append((f"S{i:04d}", customer, "WH021", 7, str(day), "2026-04-01", None, "In Transit", "1.00", "2.00", "North"))
    ids = ["BIG", "BIG", "C000", *[f"C{i:03d}" for i in range(0, 590, 2)]]
    customers = spark.createDataFrame([(i, f"Name {i}", *GOLDEN_CUSTOMERS[0][2:]) for i in ids], schemas.CUSTOMERS)
    return Sources(shipments_df(spark, rows).repartition(8), customers, s.warehouses, s.carriers)


@pytest.fixture
def shuffled_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_customer_stays_spread_over_tasks(spark, shuffled_joins):
    s = uneven_sources(spark)
    joined = joins.join_customers(s.shipments, s.customers)
    tasks = joined.where("customer_id = 'BIG'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(row["count"] for row in tasks) == 1200
    plain = joins.join_dimension(s.shipments, s.customers, "customer_id", joins.CUSTOMER_ATTRIBUTES)
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()


def test_only_large_customers_are_numbered_by_ranges(spark):
    s = uneven_sources(spark)
    runs = Path(shared_dir(spark).removeprefix("file:")) / "waybill-runs"
    before = set(runs.glob("sequence-ranges-*"))
    processed = etl.processed_shipments(s)
    (ranges,) = set(runs.glob("sequence-ranges-*")) - before
    assert spark.read.parquet(str(ranges)).count() < 1500  # of 1802 rows; 1200 are those of the large customer
    order = Window.partitionBy("customer_id").orderBy("shipment_date", "shipment_id")
    want = processed.withColumns({"n": F.row_number().over(order), "before": F.lag("shipment_date").over(order)})
    assert want.count() == 1802
    assert want.where("n <> customer_shipment_number or not before <=> previous_shipment_date").isEmpty()


def test_judging_shuffles_the_shipments_once(spark):
    rows = quarantine.judge_shipments(uneven_sources(spark))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(shipment_id") == 1
    assert {(r.reason, r["count"]) for r in rows.groupBy("reason").count().collect()} == {(None, 1190), ("missing_reference", 10)}


def test_published_rows_are_the_processed_rows(spark, tmp_path):
    processed = etl.processed_shipments(golden_sources(spark)).localCheckpoint()
    etl.publish(processed, str(tmp_path / "out"))
    back = spark.read.schema(schemas.PROCESSED).parquet(str(tmp_path / "out")).select(*schemas.PROCESSED_COLUMNS)
    assert sorted(map(str, back.collect())) == sorted(map(str, processed.collect()))


def test_publishing_shuffles_no_warehouse_and_carrier_texts(spark, tmp_path, monkeypatch):
    s = golden_sources(spark)
    again = s.warehouses.withColumn("warehouse_name", F.lit(None).cast("string"))  # every warehouse twice
    s = Sources(s.shipments, s.customers, s.warehouses.union(again), s.carriers)
    processed = etl.processed_shipments(s).localCheckpoint()
    unknown = processed.withColumns({"warehouse_name": F.lit("Renamed since"), "carrier_id": F.lit(None).cast("long")})
    shuffled = []
    unfold = joins.unfold_attributes
    monkeypatch.setattr(joins, "unfold_attributes", lambda df, *side: shuffled.append(df) or unfold(df, *side))
    for name, rows in (("known", processed), ("unknown", unknown)):
        etl.publish(rows, str(tmp_path / name), s)
        back = spark.read.schema(schemas.PROCESSED).parquet(str(tmp_path / name)).select(*schemas.PROCESSED_COLUMNS)
        assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
    known = shuffled[0].where("warehouse_id_row is not null and carrier_id_row is not null")
    assert not known.isEmpty()
    assert known.where("coalesce(warehouse_name, warehouse_region, carrier_name, service_level) is not null").isEmpty()

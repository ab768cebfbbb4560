"""Small hand-built tables for golden tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas
from waybill.sources.tables import Sources


def d(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def money(text: str | None) -> Decimal | None:
    return Decimal(text) if text is not None else None


# Seven shipments of two customers: same-day ties, an early delivery, a late
# "Delivered" row, an undelivered and a cancelled row, a zero cost.
GOLDEN_SHIPMENTS = [
    ("SHP1", "CUST000001", "WH021", 7, "2026-01-05", "2026-01-08", "2026-01-08", "Delivered", "2.00", "100.00", "North"),
    ("SHP2", "CUST000001", "WH034", 9, "2026-01-05", "2026-01-10", "2026-01-11", "Delivered", "3.00", "100.00", "North"),
    ("SHP3", "CUST000001", "WH021", 7, "2026-01-30", "2026-02-03", "2026-02-07", "Delayed", "10.00", "250.50", "North"),
    ("SHP4", "CUST000002", "WH050", 12, "2026-02-10", "2026-02-14", "2026-02-13", "Delivered", "0.50", "0.00", "South"),
    ("SHP5", "CUST000002", "WH050", 12, "2026-03-01", "2026-03-04", None, "In Transit", "4.00", "80.01", "South"),
    ("SHP6", "CUST000002", "WH021", 20, "2026-06-30", "2026-07-05", None, "Cancelled", "50.00", "900.00", "East"),
    ("SHP7", "CUST000001", "WH034", 9, "2026-02-01", "2026-02-03", "2026-02-05", "Delayed", "8.00", "120.00", "North"),
]

GOLDEN_CUSTOMERS = [
    ("CUST000001", "Ida Sommer", "ida@example.com", "Eastham", "North", dt.datetime(2026, 1, 1)),
    ("CUST000002", "Paul Renner", "paul@example.com", "Norwick", "South", dt.datetime(2026, 1, 1)),
    ("CUST000003", "Lea Brandt", "lea@example.com", "Weston", "East", dt.datetime(2026, 1, 1)),
]

# One depot for most shipments, one for the slow ones, one whose row tests repeat.
GOLDEN_WAREHOUSES = [
    ("WH021", "Fen Road", "Central", 400),
    ("WH034", "Low Wharf", "South", 75),
    ("WH050", "Kiln Lane", "North", 90),
]

# One carrier for each total in the carrier report; ids have gaps, names are out of order.
GOLDEN_CARRIERS = [
    (7, "Heron Cargo", "Economy"),
    (9, "Otter Vans", "Standard"),
    (12, "Plover Air", "Express"),
    (20, "Finch Freight", "Economy"),
]


def shipment_row(values: tuple) -> tuple:
    sid, cust, wh, carrier, shipped, expected, actual, status, kg, cost, region = values
    return (sid, cust, wh, carrier, d(shipped), d(expected), d(actual), status, money(kg), money(cost), region)


def shipments_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([shipment_row(r) for r in rows], schemas.SHIPMENTS)


def golden_sources(spark: SparkSession, shipments: list[tuple] | None = None) -> Sources:
    return Sources(
        shipments=shipments_df(spark, shipments if shipments is not None else GOLDEN_SHIPMENTS),
        customers=spark.createDataFrame(GOLDEN_CUSTOMERS, schemas.CUSTOMERS),
        warehouses=spark.createDataFrame(GOLDEN_WAREHOUSES, schemas.WAREHOUSES),
        carriers=spark.createDataFrame(GOLDEN_CARRIERS, schemas.CARRIERS),
    )

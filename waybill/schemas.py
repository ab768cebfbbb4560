"""Declared schemas and table contracts of the source tables.

Every table is read with one of these ``StructType``s, never inferred. All
fields are nullable so that invalid rows can be loaded and then reported by the
quality operators; the rules the source declares (keys, NOT NULL, text length
limits) are listed separately in :data:`CONTRACTS`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("carrier_id", T.LongType()),
        T.StructField("shipment_date", T.DateType()),
        T.StructField("expected_delivery_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("package_weight_kg", T.DecimalType(10, 2)),
        T.StructField("shipping_cost", T.DecimalType(12, 2)),
        T.StructField("destination_region", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

WAREHOUSES = T.StructType(
    [
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
    ]
)

CARRIERS = T.StructType(
    [
        T.StructField("carrier_id", T.LongType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("service_level", T.StringType()),
    ]
)

SHIPMENT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# The flat-file feed: already split into fields, every shipment field as text,
# with the carrier's name in place of its id.
FEED_FIELDS = [
    "shipment_id",
    "customer_id",
    "warehouse_id",
    "carrier",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "status",
    "package_weight_kg",
    "shipping_cost",
    "destination_region",
]

SHIPMENT_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
)

SCHEMAS: dict[str, T.StructType] = {
    "shipments": SHIPMENTS,
    "customers": CUSTOMERS,
    "warehouses": WAREHOUSES,
    "carriers": CARRIERS,
    "shipment_updates": SHIPMENT_UPDATES,
    "shipment_feed": SHIPMENT_FEED,
}

SOURCE_TABLES = ("shipments", "customers", "warehouses", "carriers")

SHIPMENT_COLUMNS = SHIPMENTS.fieldNames()

# Column order of the ETL branch's processed shipments: each join by key moves
# that key to the front, so the three foreign keys lead in reverse join order.
PROCESSED_COLUMNS = [
    "carrier_id",
    "warehouse_id",
    "customer_id",
    "shipment_id",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "status",
    "package_weight_kg",
    "shipping_cost",
    "destination_region",
    "customer_name",
    "customer_region",
    "warehouse_name",
    "warehouse_region",
    "capacity",
    "carrier_name",
    "service_level",
    "delivery_days",
    "delay_days",
    "on_time_flag",
    "shipping_cost_per_kg",
    "shipment_year",
    "shipment_month",
    "customer_shipment_number",
    "previous_shipment_date",
]

PARTITION_COLUMNS = ["destination_region", "shipment_year", "shipment_month"]

# Column order of the mart branch's enriched table.
ENRICHED_COLUMNS = [
    "shipment_id",
    "customer_id",
    "customer_name",
    "customer_city",
    "customer_region",
    "warehouse_id",
    "warehouse_name",
    "warehouse_region",
    "carrier_id",
    "carrier_name",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "status",
    "package_weight_kg",
    "shipping_cost",
    "destination_region",
    "delivery_delay_days",
    "is_delayed",
    "is_cancelled",
]

# The four shipment statuses the source knows, spelled exactly.
KNOWN_STATUSES = ("Delivered", "In Transit", "Delayed", "Cancelled")

# The five destination regions.
REGIONS = ("North", "South", "East", "West", "Central")


@dataclass(frozen=True)
class TableContract:
    """The rules a source table declares: keys, NOT NULL and text lengths."""

    table: str
    not_null: tuple[str, ...]
    unique: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)


# Declared rules of the four source tables, as in their DDL: primary keys and
# unique columns, NOT NULL columns and varchar length limits.
CONTRACTS: dict[str, TableContract] = {
    "shipments": TableContract(
        table="shipments",
        not_null=(
            "shipment_id",
            "customer_id",
            "warehouse_id",
            "carrier_id",
            "shipment_date",
            "expected_delivery_date",
            "status",
            "package_weight_kg",
            "shipping_cost",
            "destination_region",
        ),
        unique=("shipment_id",),
        max_length={
            "shipment_id": 30,
            "customer_id": 20,
            "warehouse_id": 20,
            "status": 30,
            "destination_region": 50,
        },
    ),
    "customers": TableContract(
        table="customers",
        not_null=("customer_id", "customer_name"),
        unique=("customer_id",),
        max_length={
            "customer_id": 20,
            "customer_name": 100,
            "email": 150,
            "city": 100,
            "region": 50,
        },
    ),
    "warehouses": TableContract(
        table="warehouses",
        not_null=("warehouse_id", "warehouse_name", "region", "capacity"),
        unique=("warehouse_id",),
        max_length={"warehouse_id": 20, "warehouse_name": 100, "region": 50},
    ),
    "carriers": TableContract(
        table="carriers",
        not_null=("carrier_id", "carrier_name", "service_level"),
        unique=("carrier_id", "carrier_name"),
        max_length={"carrier_name": 100, "service_level": 50},
    ),
}


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


_PROCESSED_TYPES: dict[str, T.DataType] = {
    **{f.name: f.dataType for f in SHIPMENTS.fields},
    "customer_name": T.StringType(),
    "customer_region": T.StringType(),
    "warehouse_name": T.StringType(),
    "warehouse_region": T.StringType(),
    "capacity": T.IntegerType(),
    "carrier_name": T.StringType(),
    "service_level": T.StringType(),
    "delivery_days": T.IntegerType(),
    "delay_days": T.IntegerType(),
    "on_time_flag": T.IntegerType(),
    "shipping_cost_per_kg": T.DecimalType(25, 13),
    "shipment_year": T.IntegerType(),
    "shipment_month": T.IntegerType(),
    "customer_shipment_number": T.IntegerType(),
    "previous_shipment_date": T.DateType(),
}

# Schema of the processed shipments, used to read the published folder back.
PROCESSED = T.StructType([_field(c, _PROCESSED_TYPES[c]) for c in PROCESSED_COLUMNS])


def ddl(schema: T.StructType) -> str:
    """Column definitions of ``schema`` for a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)

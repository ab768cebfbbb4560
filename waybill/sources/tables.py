"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir/name.parquet`` with its declared schema.

    The schema is never inferred; column pruning and filters reach the Parquet
    scan through Catalyst.
    """
    schema = schemas.SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The four tables both branches start from."""

    shipments: DataFrame
    customers: DataFrame
    warehouses: DataFrame
    carriers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "shipments": self.shipments,
            "customers": self.customers,
            "warehouses": self.warehouses,
            "carriers": self.carriers,
        }


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The shipments fact table and its three dimensions from ``source_dir``."""
    return Sources(
        shipments=read_table(spark, source_dir, "shipments"),
        customers=read_table(spark, source_dir, "customers"),
        warehouses=read_table(spark, source_dir, "warehouses"),
        carriers=read_table(spark, source_dir, "carriers"),
    )


def register_sources(tables: dict[str, DataFrame]) -> None:
    """Make each table addressable by name in Spark SQL (session temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)

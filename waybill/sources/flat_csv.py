"""Flat CSV export of the shipments, carrier name in place of carrier id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill import schemas

# The all-text layout of an exported record, in field order.
FLAT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in schemas.FEED_FIELDS])

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def flat_records(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """The shipments as text fields: ISO dates, amounts with two places, the
    carrier's name for its id (NULL when unmatched)."""
    names = carriers.select("carrier_id", F.col("carrier_name").alias("carrier"))
    joined = shipments.join(names, on="carrier_id", how="left")
    text = {
        "shipment_date": F.date_format("shipment_date", "yyyy-MM-dd"),
        "expected_delivery_date": F.date_format("expected_delivery_date", "yyyy-MM-dd"),
        "actual_delivery_date": F.date_format("actual_delivery_date", "yyyy-MM-dd"),
        "package_weight_kg": F.col("package_weight_kg").cast("decimal(10,2)").cast("string"),
        "shipping_cost": F.col("shipping_cost").cast("decimal(12,2)").cast("string"),
    }
    return joined.select(*[text.get(c, F.col(c)).alias(c) for c in schemas.FEED_FIELDS])


def export_flat_csv(
    shipments: DataFrame, carriers: DataFrame, path: str, records_per_file: int = 500_000
) -> None:
    """Write one CSV record per shipment row under ``path`` (a folder of part
    files), with a header and no index column.

    NULLs, unmatched carriers and empty strings are empty fields; fields with
    a comma, quote or line break are quoted, quotes doubled. A record may hold line
    breaks, so a file can only be read whole: no file gets more than ``records_per_file``.
    """
    writer = flat_records(shipments, carriers).write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.option("maxRecordsPerFile", records_per_file).csv(path)


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported records back as text with the explicit flat schema."""
    return spark.read.schema(FLAT_SCHEMA).options(**_CSV_OPTIONS).csv(path)

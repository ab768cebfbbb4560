"""The flat-file landing feed: validate, type, quarantine and append.

A line is valid when none of its eleven fields is NULL, both required dates are
real calendar dates written exactly ``yyyy-MM-dd``, the actual date is empty or
such a date, weight and cost are an optional minus, digits and at most two
decimals that fit their decimal types, and the carrier text equals a known
carrier name exactly. All checks are built-in expressions; the carrier name is
resolved with a join to the (small, size-checked) carriers table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from waybill import schemas
from waybill.operators.sequence import global_sequence
from waybill.session import stage

# Text patterns of a feed date and a feed amount.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

FEED_KEYS = ["file_name", "line_no"]


def parse_date(text: Column) -> Column:
    """The date written exactly as ``yyyy-MM-dd``, else NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    exact = text.rlike(DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == text)
    return F.when(exact, parsed)


def parse_amount(text: Column, precision: int, scale: int = 2) -> Column:
    """The amount as ``decimal(precision, scale)`` when well written and in range."""
    value = text.try_cast(f"decimal({precision},{scale})")
    return F.when(text.rlike(AMOUNT_PATTERN), value)


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated deliveries are exact copies."""
    return feed.dropDuplicates(FEED_KEYS)


def validate_feed(feed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every distinct line with its typed fields, ``reason`` (the first invalid
    field, NULL when valid) and ``raw_value`` (that field's text)."""
    names = carriers.select(F.col("carrier_name").alias("carrier"), F.col("carrier_id").alias("_carrier_id"))
    lines = distinct_lines(feed).join(names, on="carrier", how="left")
    typed = lines.withColumns(
        {
            "_shipment_date": parse_date(F.col("shipment_date")),
            "_expected": parse_date(F.col("expected_delivery_date")),
            "_actual": parse_date(F.col("actual_delivery_date")),
            "_weight": parse_amount(F.col("package_weight_kg"), 10),
            "_cost": parse_amount(F.col("shipping_cost"), 12),
        }
    )
    failed: dict[str, Column] = {
        "shipment_id": F.col("shipment_id").isNull(),
        "customer_id": F.col("customer_id").isNull(),
        "warehouse_id": F.col("warehouse_id").isNull(),
        "carrier": F.col("_carrier_id").isNull(),
        "shipment_date": F.col("_shipment_date").isNull(),
        "expected_delivery_date": F.col("_expected").isNull(),
        "actual_delivery_date": F.col("actual_delivery_date").isNull()
        | ((F.col("actual_delivery_date") != F.lit("")) & F.col("_actual").isNull()),
        "status": F.col("status").isNull(),
        "package_weight_kg": F.col("_weight").isNull(),
        "shipping_cost": F.col("_cost").isNull(),
        "destination_region": F.col("destination_region").isNull(),
    }
    reason = F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in failed.items()])
    raw = F.coalesce(*[F.when(F.col("reason") == F.lit(name), F.col(name)) for name in failed])
    return typed.withColumn("reason", reason).withColumn("raw_value", raw)


def feed_rows(validated: DataFrame) -> DataFrame:
    """The valid lines as typed shipment rows, keyed by file and line."""
    return validated.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "shipment_id",
        "customer_id",
        "warehouse_id",
        F.col("_carrier_id").alias("carrier_id"),
        F.col("_shipment_date").alias("shipment_date"),
        F.col("_expected").alias("expected_delivery_date"),
        F.col("_actual").alias("actual_delivery_date"),
        "status",
        F.col("_weight").alias("package_weight_kg"),
        F.col("_cost").alias("shipping_cost"),
        "destination_region",
    )


def feed_quarantine(validated: DataFrame) -> DataFrame:
    """Every invalid line with the first field that makes it invalid."""
    return validated.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "raw_value")


def _existing(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The stored columns, or None where nothing is stored yet. Other errors pass."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.select(*columns)


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str] = FEED_KEYS) -> int:
    """Append the rows of ``rows`` whose ``keys`` are not yet stored at ``path``.

    Each append is one job whose files become visible only on commit, so a run
    stopped midway adds nothing and the rerun appends exactly the missing lines.
    Returns the number of rows appended.
    """
    stored = _existing(spark, path, keys)
    if stored is None:
        fresh = rows
    else:
        if "file_name" in keys:
            # Only the stored lines of the files in this batch can repeat it.
            files = rows.select("file_name").distinct()
            stored = stored.join(files, on="file_name", how="left_semi")
        fresh = rows.join(stored.distinct(), on=keys, how="left_anti")
    fresh = stage(fresh, "feed-append")
    count = fresh.count()
    if count or stored is None:  # an empty store can be read too
        fresh.write.mode("append").parquet(path)
    return count


def ingest_feed(
    spark: SparkSession,
    feed: DataFrame,
    carriers: DataFrame,
    store_path: str,
    quarantine_path: str,
) -> dict[str, int]:
    """Validate the feed, append good lines to the store and bad ones to the
    quarantine, each only once. Returns how many lines went where."""
    validated = stage(validate_feed(feed, carriers), "feed-validated")
    appended = append_new(spark, feed_rows(validated), store_path)
    quarantined = append_new(spark, feed_quarantine(validated), quarantine_path)
    return {"appended": appended, "quarantined": quarantined}


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The shipments store the feed appends to, with its declared schema."""
    schema = "file_name string, line_no bigint, " + schemas.ddl(schemas.SHIPMENTS).replace("`", "")
    return spark.read.schema(schema).parquet(store_path)


def new_carrier_keys(feed: DataFrame, carriers: DataFrame) -> DataFrame:
    """Surrogate ids for carrier names seen in the feed but not yet known.

    Candidates are distinct non-empty texts equal to no carrier name; they are
    numbered in code-point order from the largest existing id plus one, with
    no gaps. The numbering is distributed (range-partitioned positions), so
    the candidates never meet in one task.
    """
    texts = feed.where(F.col("carrier").isNotNull() & (F.col("carrier") != F.lit(""))).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    known = carriers.select(F.col("carrier_name").alias("carrier")).where(F.col("carrier").isNotNull()).distinct()
    candidates = texts.join(known, on="carrier", how="left_anti").withColumnRenamed("carrier", "carrier_name")
    # One scalar: the largest id in use.
    top = carriers.agg(F.max("carrier_id")).first()[0] or 0
    numbered = global_sequence(candidates, ["carrier_name"], "carrier_id", start=int(top) + 1)
    return numbered.select("carrier_name", F.col("carrier_id").cast("long"), "feed_rows")


def repeated_feed_files(feed: DataFrame) -> DataFrame:
    """Landing files with lines stored more than once: per file, stored rows,
    distinct lines, lines stored more than once, and whether every line of the
    file is repeated (the whole file was delivered again)."""
    per_line = feed.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("_copies").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("_copies") > 1).alias("repeated_lines"),
    )
    return per_file.where(F.col("repeated_lines") > 0).withColumn(
        "whole_file_repeated", F.col("repeated_lines") == F.col("distinct_lines")
    )

"""Parallel range scans of the fact table on ``shipment_date``.

The split follows the JDBC partitioned read: ``n`` predicates over the column
between two bounds, the first also taking NULL and everything below the lower
bound, the last everything from its start upwards. The bounds only divide the
work, so every stored row is returned exactly once.

For a database, :func:`read_jdbc_ranged` hands the split to Spark's JDBC
source. For files, :func:`read_ranged` unions one filtered scan per range; the
filter is pushed into the Parquet reader, which skips row groups outside the
range, so on date-clustered files each range reads only its own data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def range_bounds(lower: dt.date, upper: dt.date, n: int) -> list[dt.date]:
    """The ``n - 1`` inner boundaries between ``lower`` and ``upper``."""
    span = (upper - lower).days
    return [lower + dt.timedelta(days=(i * span) // n) for i in range(1, n)]


def range_predicates(column: str, lower: dt.date, upper: dt.date, n: int) -> list[str]:
    """``n`` disjoint SQL predicates on ``column`` that together cover every row.

    The name stands unquoted, as every database accepts it.
    """
    if n <= 1:
        return ["1 = 1"]
    bounds = range_bounds(lower, upper, n)
    preds = [f"{column} < DATE '{bounds[0].isoformat()}' OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= DATE '{lo.isoformat()}' AND {column} < DATE '{hi.isoformat()}'")
    preds.append(f"{column} >= DATE '{bounds[-1].isoformat()}'")
    return preds


def read_ranged(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    column: str = "shipment_date",
    lower: dt.date = dt.date(2026, 1, 1),
    upper: dt.date = dt.date(2026, 7, 1),
    n: int = 8,
) -> DataFrame:
    """Read the Parquet table at ``path`` as ``n`` ``column`` ranges."""
    parts = [spark.read.schema(schema).parquet(path).where(p) for p in range_predicates(column, lower, upper, n)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_properties(properties: dict[str, str] | None = None) -> dict[str, str]:
    """Connection properties of a read: timestamps without time zone stay so."""
    return {"preferTimestampNTZ": "true", **(properties or {})}


def read_jdbc_ranged(
    spark: SparkSession,
    url: str,
    table: str,
    column: str = "shipment_date",
    lower: dt.date = dt.date(2026, 1, 1),
    upper: dt.date = dt.date(2026, 7, 1),
    n: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC as ``n`` parallel ``column`` ranges.

    Uses the same predicates as :func:`read_ranged`, so rows outside the
    bounds and NULL dates are read too.
    """
    return spark.read.jdbc(
        url, table, predicates=range_predicates(column, lower, upper, n), properties=read_properties(properties)
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole (dimension) table over one JDBC connection."""
    return spark.read.jdbc(url, table, properties=read_properties(properties))


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
    column_types: str | None = None,
) -> None:
    """Drop, recreate and fill ``table`` over JDBC, inserting in batches.

    Each Spark partition inserts over its own connection and commits once it
    is done; ``batch_size`` rows go per round trip.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", int(batch_size)).option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()

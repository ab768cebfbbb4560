"""Sinks: the partitioned Parquet dataset, catalog views and tables, managed
source tables.

Writers replace their target in full when the feature requires it (Spark's
``overwrite`` mode on a path or table the caller names); they never remove
anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waybill import schemas


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = tuple(schemas.PARTITION_COLUMNS),
    max_records_per_file: int | None = None,
    rebalance: bool = True,
) -> None:
    """Publish ``df`` as Parquet under ``path``, one directory level per column
    of ``by``, replacing the whole folder.

    ``partitionOverwriteMode=static`` makes partitions of an earlier run that
    the new rows lack disappear. Rows are clustered on ``by`` with a
    ``rebalance`` hint rather than a plain repartition: adaptive execution then
    splits large directories over several tasks and files, so a handful of
    partition values does not mean a handful of writing tasks. NULL and empty
    text both land in Spark's default partition and read back as NULL.
    Rows read from a folder already partitioned by ``by`` need no new
    clustering (``rebalance=False``): each input file holds one directory's
    rows, so the copy runs without a shuffle.
    """
    clustered = df.hint("rebalance", *by) if rebalance else df
    writer = (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType = schemas.PROCESSED
) -> DataFrame:
    """Read a published folder back with an explicit schema, in schema order.

    Partition columns take their types from ``schema`` instead of being
    inferred from directory names; filters on them prune directories.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialize(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Publish a model as a session view (``kind="view"``) or as a catalog
    table rebuilt in full (``kind="table"``); returns the published relation."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
    elif kind == "table":
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
    else:
        raise ValueError(f"unknown materialization {kind!r}")
    return spark.table(name)


def load_managed_table(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType) -> None:
    """Drop and recreate managed table ``table`` with ``schema``, then insert
    every row of ``df`` unchanged.

    The whole insert commits as one job, so a failed load leaves no partial
    table contents behind the catalog entry.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schemas.ddl(schema)}) USING parquet")
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(table)

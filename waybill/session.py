"""Where jobs keep intermediate and published data.

Jobs that must cut lineage or publish results use the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only when it is unset does the library fall back to a folder under the
session's warehouse directory (the catalog's own shared location) and register
it as the checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    shared_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/waybill-runs/{job}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, job: str) -> str:
    """Create a fresh catalog database for one run of ``job``; return its name."""
    name = f"waybill_{job}_{uuid.uuid4().hex[:10]}"
    location = new_run_dir(spark, job) + "/db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the shared folder and read
    it back: lineage is cut, the rows are fixed (a lost executor cannot change
    them on recomputation), and later passes read only the columns they use."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

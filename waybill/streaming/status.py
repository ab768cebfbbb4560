"""Structured Streaming jobs over the shipment status events.

Events arrive as files in a landing folder, in arrival order, late and
sometimes twice. The jobs keep their state in Spark's state store, checkpoint
to the shared folder, and upsert their current result into a table:

* :func:`start_current_status` drops repeated update ids and keeps, per
  shipment, the latest event (greatest event time, then update id) and the
  number of distinct events;
* :func:`start_hourly_counts` drops repeated update ids and counts events per
  one-hour event-time window and status;
* :func:`start_late_alerts` compares events with the stored shipments' expected
  dates and keeps, per late shipment, the event that showed it first.

Events count however late they arrive, so no job sets a watermark;
their state grows with the number of update ids seen (for the dedup) and of
shipments or windows. For large
state use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).

The sink is an upsert in merge-on-read form: every micro-batch writes the
updated rows of its keys into its own ``batch_id`` partition (replacing that
partition if a restarted query replays the batch, so replays are idempotent),
and readers take the row from the latest batch for each key. Restart from the
checkpoint neither loses nor double counts events.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill import schemas
from waybill.operators.updates import latest_event
from waybill.session import stage


def read_event_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The status events in ``landing_path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schemas.SHIPMENT_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_path)


def current_status_updates(events: DataFrame) -> DataFrame:
    """Streaming per-shipment state: latest event and number of distinct events.

    Repeated copies are dropped by update id first (state keyed by event), so
    the per-shipment state is a fixed-size latest event and a count, however
    many events one shipment receives.
    """
    keyed = events.where(F.col("shipment_id").isNotNull()).dropDuplicates(["update_id"])
    per = keyed.groupBy("shipment_id").agg(latest_event().alias("_latest"), F.count(F.lit(1)).alias("events"))
    return per.select(
        "shipment_id",
        F.col("_latest.status").alias("status"),
        F.col("_latest.actual_delivery_date").alias("actual_delivery_date"),
        F.col("_latest.event_time").alias("event_time"),
        F.col("_latest.update_id").alias("update_id"),
        "events",
    )


def hourly_count_updates(events: DataFrame) -> DataFrame:
    """Streaming distinct events per one-hour event-time window and status."""
    distinct = events.dropDuplicates(["update_id"])
    per = distinct.groupBy(F.window("event_time", "1 hour"), "status").agg(F.count(F.lit(1)).alias("events"))
    return per.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "status",
        "events",
    )


def expected_dates(shipments: DataFrame) -> DataFrame:
    """The latest expected delivery date stored for each shipment id that has one."""
    dated = shipments.where("shipment_id is not null and expected_delivery_date is not null")
    return dated.groupBy("shipment_id").agg(F.max("expected_delivery_date").alias("expected_delivery_date"))


def late_alert_updates(events: DataFrame, expected: DataFrame) -> DataFrame:
    """Streaming per-shipment state: the event received first among those that show lateness.

    An event's day is its actual delivery date or else its UTC day; it shows lateness
    when that is after the expected date, unless the shipment was cancelled. Only
    late shipments have state, one event each. The least event by arrival doesn't depend on
    copies or on how the stream is ordered and split, and later events never withdraw it.
    """
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    days_late = F.date_diff(F.coalesce("actual_delivery_date", utc_day), "expected_delivery_date")
    late = events.join(expected, "shipment_id").withColumn("days_late", days_late).where("days_late > 0 and status <> 'Cancelled'")
    alert = F.struct("received_at", "update_id", "status", "expected_delivery_date", "days_late")
    first = late.groupBy("shipment_id").agg(F.min(alert).alias("_first"))
    return first.select("shipment_id", *[F.col(f"_first.{c}").alias(c) for c in LATE_ALERT_COLUMNS[1:]])


def upsert_batches(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch into its own partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )

    return write


def read_upserted(spark: SparkSession, table_path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current rows of an upserted table: per key, the row of the latest batch."""
    stored = spark.read.parquet(table_path)
    values = [c for c in columns if c not in keys]
    latest = stored.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)


def _start(
    updates: DataFrame,
    table_path: str,
    checkpoint_path: str,
    name: str,
    available_now: bool,
) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert_batches(table_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


CURRENT_STATUS_COLUMNS = ["shipment_id", "status", "actual_delivery_date", "event_time", "update_id", "events"]
HOURLY_COLUMNS = ["window_start", "window_end", "status", "events"]
LATE_ALERT_COLUMNS = ["shipment_id", "update_id", "status", "received_at", "expected_delivery_date", "days_late"]


def start_current_status(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the current-status job; with ``available_now`` it stops once the
    landing folder is consumed."""
    events = read_event_stream(spark, landing_path, max_files_per_trigger)
    return _start(current_status_updates(events), table_path, checkpoint_path, "current_status", available_now)


def read_current_status(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, ["shipment_id"], CURRENT_STATUS_COLUMNS)


def start_hourly_counts(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the hourly event-count job over the landing folder."""
    events = read_event_stream(spark, landing_path, max_files_per_trigger)
    return _start(hourly_count_updates(events), table_path, checkpoint_path, "hourly_status_events", available_now)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, ["window_start", "status"], HOURLY_COLUMNS)


def start_late_alerts(
    spark: SparkSession,
    landing_path: str,
    shipments: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the alert job over the landing folder against the stored ``shipments``.

    Their expected dates are read once, at the start; a restart reads them anew.
    """
    events = read_event_stream(spark, landing_path, max_files_per_trigger)
    alerts = late_alert_updates(events, stage(expected_dates(shipments), "expected-dates"))
    return _start(alerts, table_path, checkpoint_path, "late_shipment_alerts", available_now)


def read_late_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path, ["shipment_id"], LATE_ALERT_COLUMNS)

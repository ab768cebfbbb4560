"""Status events: latest state per shipment, timelines, merge, arrival lag.

Events can arrive late, out of order and more than once (copies share their
``update_id``). The latest event of a shipment is the one with the greatest
``event_time``, ties to the greatest ``update_id``; it is found with one
``max(struct(...))`` aggregate, which combines map-side, so a shipment with
many events never gathers them in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def distinct_events(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (copies of an event are identical)."""
    return updates.dropDuplicates(["update_id"])


def latest_event() -> F.Column:
    """The latest event of a group as a struct, by event time then update id."""
    return F.max(
        F.struct(
            F.col("event_time"),
            F.col("update_id"),
            F.col("status"),
            F.col("actual_delivery_date"),
        )
    )


def current_status(updates: DataFrame) -> DataFrame:
    """Per non-NULL shipment id: the latest event and the number of distinct events."""
    keyed = updates.where(F.col("shipment_id").isNotNull())
    per = keyed.groupBy("shipment_id").agg(
        latest_event().alias("_latest"),
        F.count_distinct("update_id").alias("events"),
    )
    return per.select(
        "shipment_id",
        F.col("_latest.status").alias("status"),
        F.col("_latest.actual_delivery_date").alias("actual_delivery_date"),
        F.col("_latest.event_time").alias("event_time"),
        F.col("_latest.update_id").alias("update_id"),
        "events",
    )


def merge_status_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Every shipment row, with status and actual date taken from its latest event.

    Rows without events and events for NULL or unknown ids change nothing, so
    applying the same events again gives the same table.
    """
    latest = (
        updates.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(latest_event().alias("_latest"))
    )
    joined = shipments.join(latest, on="shipment_id", how="left")
    has_event = F.col("_latest").isNotNull()
    return joined.select(
        *[
            F.when(has_event, F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("status", "actual_delivery_date")
            else F.col(c)
            for c in shipments.columns
        ]
    )


def unknown_shipment_events(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Events whose shipment id is NULL or matches no shipment; kept aside."""
    keys = shipments.select("shipment_id").where(F.col("shipment_id").isNotNull()).distinct()
    null_ids = updates.where(F.col("shipment_id").isNull())
    unknown = updates.where(F.col("shipment_id").isNotNull()).join(keys, on="shipment_id", how="left_anti")
    return unknown.unionByName(null_ids)


def shipment_status_history(updates: DataFrame) -> DataFrame:
    """Per shipment: its statuses in event order, first and last event time, count.

    Copies of an event are identical, so they collapse inside the collected
    timeline (a set, linear in the events) and the events are grouped by shipment in a
    single shuffle.
    """
    events = updates.where(F.col("shipment_id").isNotNull())
    per = events.groupBy("shipment_id").agg(
        F.sort_array(F.collect_set(F.struct("event_time", "update_id", "status"))).alias("_timeline"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per.select(
        "shipment_id",
        F.transform("_timeline", lambda e: e["status"]).alias("statuses"),
        "first_event_time",
        "last_event_time",
        F.size("_timeline").cast("long").alias("events"),
    )


def status_transition_times(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pair of statuses: how often shipments pass from one to the other, and the
    mean, median and 90th percentile of the hours between.

    A stay lasts while a shipment's events, in event order, repeat one status; a
    transition takes from the beginning of one stay to that of the next. Copies of
    an event are neighbours with equal status, so they fall into one stay.
    """
    in_order = Window.partitionBy("shipment_id").orderBy("event_time", "update_id")
    before = F.lag(F.struct("status", "event_time")).over(in_order)
    events = updates.where(F.col("shipment_id").isNotNull()).select("shipment_id", "update_id", "event_time", "status")
    stays = events.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status"))
    )
    moves = stays.withColumn("_before", before).where(F.col("_before").isNotNull())
    hours = (F.unix_micros("event_time") - F.unix_micros("_before.event_time")) / F.lit(3.6e9)
    per = moves.groupBy(F.col("_before.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg(hours).alias("mean_hours"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("_q"),
    )
    return per.select("*", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")).drop("_q")


def month_closes(first_month: dt.date, last_month: dt.date) -> list[tuple[dt.date, dt.datetime]]:
    """The first day of each month from one to the other, and the instant (UTC) at which the month closes."""
    months = range(first_month.year * 12 + first_month.month - 1, last_month.year * 12 + last_month.month + 1)
    days = [dt.date(month // 12, month % 12 + 1, 1) for month in months]
    return [
        (day, dt.datetime(after.year, after.month, 1, tzinfo=dt.timezone.utc))
        for day, after in zip(days, days[1:], strict=False)
    ]


def month_end_restatement(
    updates: DataFrame,
    shipments: DataFrame,
    first_month: dt.date = dt.date(2026, 1, 1),
    last_month: dt.date = dt.date(2026, 6, 1),
) -> DataFrame:
    """How far each month-end status report was off, since events arrived after it.

    At the close of a month a shipment has the status of its latest event before it.
    The report knew only the events received by then; the restated figures use all.
    Counts shipments per month, stored destination region and status. A shipment
    stored with several regions counts in each, an unknown one under NULL. All closes
    are read off in one aggregate per shipment. Its rows are many times wider than
    an event, so the events are shuffled and sorted, not those rows.
    """
    closes = month_closes(first_month, last_month)
    event = F.struct("event_time", "update_id", "status")

    def latest(close: dt.datetime, *columns: str) -> F.Column:
        at = F.timestamp_seconds(F.lit(int(close.timestamp())))
        before = F.lit(True)
        for column in columns:
            before = before & (F.col(column) < at)
        return F.max(F.when(before, event))

    def counted(month: dt.date, side: str, reported: int) -> F.Column:
        return F.when(
            F.col(side).isNotNull(),
            F.struct(
                F.lit(month).alias("month"),
                F.col(side)["status"].alias("status"),
                F.lit(reported).alias("reported"),
                F.lit(1 - reported).alias("restated"),
            ),
        )

    per_shipment = (
        updates.where(F.col("shipment_id").isNotNull())
        .repartition("shipment_id")
        .groupBy("shipment_id")
        .agg(
            *(latest(close, "event_time", "received_at").alias(f"reported_{k}") for k, (_, close) in enumerate(closes)),
            *(latest(close, "event_time").alias(f"restated_{k}") for k, (_, close) in enumerate(closes)),
        )
    )
    sides = [
        counted(month, f"{side}_{k}", reported)
        for k, (month, _) in enumerate(closes)
        for side, reported in (("reported", 1), ("restated", 0))
    ]
    regions = (
        shipments.where(F.col("shipment_id").isNotNull())
        .select("shipment_id", "destination_region")
        .repartition("shipment_id")  # for the join too, so that distinct needs no shuffle of its own
        .distinct()
    )
    return (
        per_shipment.join(regions, "shipment_id", "left")
        .select("destination_region", F.explode(F.array_compact(F.array(*sides))).alias("_side"))
        .groupBy(F.col("_side.month").alias("month"), "destination_region", F.col("_side.status").alias("status"))
        .agg(
            F.sum("_side.reported").alias("reported_shipments"),
            F.sum("_side.restated").alias("restated_shipments"),
            F.sum(F.col("_side.restated") - F.col("_side.reported")).alias("difference"),
        )
    )


def arrival_lag_seconds() -> F.Column:
    """Seconds from an event to its arrival; negative if it arrived first."""
    return (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))).cast("double") / 1e6


def update_lag_quantiles(updates: DataFrame, late_after: float = 3600.0, accuracy: int = 10_000) -> DataFrame:
    """Per source: events, late events (lag > ``late_after`` s), approximate
    lag percentiles and the greatest lag."""
    events = distinct_events(updates).select("source", arrival_lag_seconds().alias("_lag"))
    q = F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy)
    per = events.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_lag") > F.lit(float(late_after))).alias("late_events"),
        q.alias("_q"),
        F.max("_lag").alias("max_lag"),
    )
    return per.select(
        "source",
        "events",
        "late_events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
        "max_lag",
    )

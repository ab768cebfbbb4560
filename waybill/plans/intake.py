"""The daily intake: new feed lines and status events into the stored shipments, then the mart.

Each run of the intake has a name (such as its date) and four steps. The steps
finish one by one in the journal of :mod:`waybill.sources.versions`, so a run that
stopped is started again under its name and goes on where it was. Lines and events
may come in any order and be spread over any runs: the stored tables depend
only on all that has come in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.operators.updates import distinct_events, latest_event, merge_status_updates, unknown_shipment_events
from waybill.plans import mart
from waybill.session import stage
from waybill.sources import feed
from waybill.sources.tables import Sources
from waybill.sources.versions import Change, VersionedTables


def month() -> Column:
    """The part of a stored shipment: its month, since events mostly reach recent shipments."""
    return F.coalesce(F.date_format("shipment_date", "'month-'yyyy-MM"), F.lit("undated"))


def load_shipments(store: VersionedTables, shipments: DataFrame) -> None:
    """Store the given shipments, repeats kept, unless a table is stored already.

    The feed line a row came from is kept beside it; given rows have none.
    """
    if store.holds("shipments"):
        return
    rows = shipments.select(
        *schemas.SHIPMENT_COLUMNS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no")
    )
    store.commit("first load", "shipments", {"shipments": Change(rows, part=month())})


def take_feed(store: VersionedTables, run: str, lines: DataFrame, carriers: DataFrame) -> None:
    """Append the valid feed lines to the shipments and the others, with their reason,
    to the quarantine; lines that came before are left out."""
    if store.done(run, "feed"):
        return
    validated = stage(feed.validate_feed(lines, carriers), "feed-validated")
    good, bad = feed.feed_rows(validated), feed.feed_quarantine(validated)
    good = good.join(store.read("shipments").select(*feed.FEED_KEYS), feed.FEED_KEYS, "left_anti")
    if store.holds("quarantine"):
        bad = bad.join(store.read("quarantine").select(*feed.FEED_KEYS), feed.FEED_KEYS, "left_anti")
    good = good.select(*schemas.SHIPMENT_COLUMNS, *feed.FEED_KEYS)
    store.commit(run, "feed", {"shipments": Change(good, [], month()), "quarantine": Change(bad, [])})


def apply_events(store: VersionedTables, run: str, events: DataFrame) -> None:
    """Give the stored shipments the status of their latest event so far.

    Only months with a shipment that changes are written anew. The latest event of every
    shipment is kept, since a shipment can be stored after its events; events of
    unknown shipments are also kept aside whole.
    """
    if store.done(run, "events"):
        return
    fields = ["shipment_id", "event_time", "update_id", "status", "actual_delivery_date"]
    unknown = candidates = events.select(*schemas.SHIPMENT_UPDATES.fieldNames())
    candidates = candidates.where("shipment_id is not null").select(*fields)
    if store.holds("latest_events"):
        candidates = candidates.unionByName(store.read("latest_events"))
        unknown = unknown.unionByName(store.read("unknown_events"))
    latest = candidates.groupBy("shipment_id").agg(latest_event().alias("latest")).select("shipment_id", "latest.*")
    latest = stage(latest.select(*fields), "latest-events")

    shipments = store.read("shipments")
    news = latest.select("shipment_id", F.struct("status", "actual_delivery_date").alias("new"))
    stale = shipments.join(news, "shipment_id").where(~F.struct("status", "actual_delivery_date").eqNullSafe(F.col("new")))
    months = [row[0] for row in stale.select(month()).distinct().collect()]
    merged = merge_status_updates(store.read("shipments", months), latest)
    store.commit(
        run,
        "events",
        {
            "shipments": Change(merged, months, month()),
            "latest_events": Change(latest),
            "unknown_events": Change(distinct_events(unknown_shipment_events(shipments, unknown))),
        },
    )


def build_mart(store: VersionedTables, run: str, sources: Sources) -> None:
    """Replace the enriched table and the regional mart, each in full."""
    if not store.done(run, "enriched"):
        rows = mart.enrich_shipments(
            mart.stg_shipments(store.read("shipments")),
            mart.stg_customers(sources.customers),
            mart.stg_warehouses(sources.warehouses),
            mart.stg_carriers(sources.carriers),
        )
        store.commit(run, "enriched", {"shipments_enriched": Change(rows)})
    if not store.done(run, "mart"):
        rows = mart.performance_by(store.read("shipments_enriched"), "destination_region")
        store.commit(run, "mart", {"performance_mart": Change(rows)})


def run_intake(
    store: VersionedTables, run: str, sources: Sources, lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Do what is left of the intake ``run`` and return the regional mart.

    ``sources.shipments`` are stored at the very first run only.
    """
    load_shipments(store, sources.shipments)
    take_feed(store, run, lines, sources.carriers)
    apply_events(store, run, events)
    build_mart(store, run, sources)
    return mart.order_mart(store.read("performance_mart"))

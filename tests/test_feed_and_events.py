"""Feed validation and ingest, carrier keys, status events and streaming.
All lines and events are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import golden_sources, shipments_df
from waybill import schemas
from waybill.operators import updates
from waybill.sources import feed
from waybill.streaming import status


def line(no: int, **changes) -> tuple:
    fields = dict(
        shipment_id=f"F{no}", customer_id="CUST000001", warehouse_id="WH021", carrier="Heron Cargo",
        shipment_date="2026-03-04", expected_delivery_date="2026-03-06", actual_delivery_date="",
        status="In Transit", package_weight_kg="1.50", shipping_cost="10.00", destination_region="North",
    )
    fields.update(changes)
    return ("landing/2026-03-05/a.csv", no, *[fields[f] for f in schemas.FEED_FIELDS])


def feed_df(spark, lines):
    return spark.createDataFrame(lines, schemas.SHIPMENT_FEED)


def test_feed_reasons(spark):
    carriers = golden_sources(spark).carriers
    lines = [
        line(1),
        line(2, shipment_date="2026/03/04"),
        line(3, expected_delivery_date="2026-02-30"),
        line(4, actual_delivery_date="n/a"),
        line(5, package_weight_kg="1,50"),
        line(6, shipping_cost="1.234"),
        line(7, carrier="dhl"),
        line(8, destination_region=None),
        line(9, shipment_date=" 2026-03-04"),
        line(10, package_weight_kg="-3"),
        line(11, shipping_cost="12345678901.00"),
        line(12, actual_delivery_date="2026-03-07", customer_id=None, carrier="nobody"),
        line(1),
    ]
    validated = feed.validate_feed(feed_df(spark, lines), carriers)
    reasons = {r["line_no"]: (r["reason"], r["raw_value"]) for r in feed.feed_quarantine(validated).collect()}
    assert reasons == {
        2: ("shipment_date", "2026/03/04"),
        3: ("expected_delivery_date", "2026-02-30"),
        4: ("actual_delivery_date", "n/a"),
        5: ("package_weight_kg", "1,50"),
        6: ("shipping_cost", "1.234"),
        7: ("carrier", "dhl"),
        8: ("destination_region", None),
        9: ("shipment_date", " 2026-03-04"),
        11: ("shipping_cost", "12345678901.00"),
        12: ("customer_id", None),
    }
    good = {r["line_no"]: r for r in feed.feed_rows(validated).collect()}
    assert set(good) == {1, 10}
    assert good[1]["carrier_id"] == 7 and good[1]["actual_delivery_date"] is None
    assert good[10]["package_weight_kg"] == -3


def test_ingest_appends_each_line_once(spark, tmp_path):
    carriers = golden_sources(spark).carriers
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    first = feed.ingest_feed(spark, feed_df(spark, [line(1), line(2, status=None)]), carriers, store, quarantine)
    assert first == {"appended": 1, "quarantined": 1}
    second = feed.ingest_feed(spark, feed_df(spark, [line(1), line(2, status=None), line(3)]), carriers, store, quarantine)
    assert second == {"appended": 1, "quarantined": 0}
    assert sorted(r["line_no"] for r in feed.read_store(spark, store).collect()) == [1, 3]


def test_new_carrier_keys(spark):
    carriers = golden_sources(spark).carriers
    lines = [line(1, carrier="Zeta"), line(2, carrier="Alpha"), line(3, carrier="Alpha"), line(4, carrier=""),
             line(5, carrier="Heron Cargo"), line(6, carrier=" Heron Cargo"), line(7, carrier=None)]
    got = [tuple(r) for r in feed.new_carrier_keys(feed_df(spark, lines), carriers).orderBy("carrier_id").collect()]
    assert got == [(" Heron Cargo", 21, 1), ("Alpha", 22, 2), ("Zeta", 23, 1)]


def ts(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


EVENTS = [
    # update_id, shipment_id, status, actual, event_time, received_at, source, note
    (1, "SHP1", "In Transit", None, ts(8), ts(8, 5), "hub_scanner", None),
    (2, "SHP1", "Delivered", dt.date(2026, 3, 1), ts(10), ts(10, 1), "driver_app", None),
    (3, "SHP1", "Out for Delivery", None, ts(9), ts(12), "carrier_api", None),
    (2, "SHP1", "Delivered", dt.date(2026, 3, 1), ts(10), ts(10, 1), "driver_app", None),
    (4, "SHP2", "Lost", None, ts(9), ts(9), "manual", "made up"),
    (5, "SHP2", "Returned", None, ts(9), ts(9, 30), "manual", None),
    (6, None, "Delivered", None, ts(9), ts(9), None, None),
    (7, "NOPE", "Delivered", None, ts(9), ts(9), "manual", None),
]


def events_df(spark):
    return spark.createDataFrame(EVENTS, schemas.SHIPMENT_UPDATES)


def test_latest_event_and_merge(spark):
    current = {r["shipment_id"]: r for r in updates.current_status(events_df(spark)).collect()}
    assert current["SHP1"]["status"] == "Delivered" and current["SHP1"]["events"] == 3
    assert current["SHP2"]["status"] == "Returned" and current["SHP2"]["update_id"] == 5
    shipments = golden_sources(spark).shipments
    merged = {r["shipment_id"]: r for r in updates.merge_status_updates(shipments, events_df(spark)).collect()}
    assert merged["SHP2"]["status"] == "Returned" and merged["SHP2"]["actual_delivery_date"] is None
    assert merged["SHP3"]["status"] == "Delayed"
    again = updates.merge_status_updates(updates.merge_status_updates(shipments, events_df(spark)), events_df(spark))
    assert sorted(again.collect()) == sorted(merged.values())
    unknown = {r["update_id"] for r in updates.unknown_shipment_events(shipments, events_df(spark)).collect()}
    assert unknown == {6, 7}


def test_status_history_and_lag(spark):
    history = {r["shipment_id"]: r for r in updates.shipment_status_history(events_df(spark)).collect()}
    assert history["SHP1"]["statuses"] == ["In Transit", "Out for Delivery", "Delivered"]
    lag = {r["source"]: r for r in updates.update_lag_quantiles(events_df(spark)).collect()}
    assert lag["carrier_api"]["max_lag"] == 3 * 3600.0 and lag["carrier_api"]["late_events"] == 1
    assert lag["driver_app"]["events"] == 1


def land(spark, rows, path):
    spark.createDataFrame(rows, schemas.SHIPMENT_UPDATES).coalesce(1).write.mode("append").parquet(path)


def test_streams_resume_and_match_batch(spark, tmp_path):
    landing, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "current"), str(tmp_path / "ck")
    hourly, hourly_ck = str(tmp_path / "hourly"), str(tmp_path / "hourly_ck")
    land(spark, EVENTS[:3], landing)
    status.start_current_status(spark, landing, table, checkpoint).awaitTermination()
    status.start_hourly_counts(spark, landing, hourly, hourly_ck).awaitTermination()
    # Late copies and new events arrive after a stop; the restart resumes.
    land(spark, EVENTS[3:], landing)
    status.start_current_status(spark, landing, table, checkpoint).awaitTermination()
    status.start_hourly_counts(spark, landing, hourly, hourly_ck).awaitTermination()
    got = sorted(tuple(r) for r in status.read_current_status(spark, table).collect())
    want = sorted(tuple(r) for r in updates.current_status(events_df(spark)).collect())
    assert got == want
    counts = {(r["window_start"], r["status"]): r["events"] for r in status.read_hourly_counts(spark, hourly).collect()}
    assert counts[(ts(10), "Delivered")] == 1
    assert counts[(ts(9), "Delivered")] == 2
    assert sum(counts.values()) == 7


def test_status_conflicts(spark):
    from waybill.operators import quality

    rows = [
        ("A", "C", "W", 1, "2026-01-05", "2026-01-08", None, "Delivered", "1.00", "1.00", "North"),
        ("B", "C", "W", 1, "2026-01-05", "2026-01-08", "2026-01-01", "In Transit", "1.00", "1.00", "North"),
        ("C", "C", "W", 1, "2026-01-05", "2026-01-08", None, "delivered", "1.00", "1.00", "North"),
    ]
    got = sorted((r["shipment_id"], r["conflict"]) for r in quality.status_date_conflicts(shipments_df(spark, rows)).collect())
    assert got == [("A", "delivered_without_date"), ("B", "arrived_before_shipped"), ("B", "undelivered_with_date"),
                   ("C", "unknown_status")]


def march(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


# SHP9 shows lateness in updates 2 and 3, received together; SHP8 arrives on its
# day, SHP7 is cancelled, SHP6 has no expected date.
LATE_EVENTS = [
    (1, "SHP9", "In Transit", None, march(5, 23), march(5, 23), "hub_scanner", None),
    (2, "SHP9", "Delayed", None, march(7, 1), march(8, 9), "manual", None),
    (3, "SHP9", "Delivered", dt.date(2026, 3, 6), march(9, 1), march(8, 9), "manual", None),
    (2, "SHP9", "Delayed", None, march(7, 1), march(8, 9), "manual", None),
    (4, "SHP9", "Delivered", None, march(5, 1), march(8, 1), "manual", None),
    (5, "SHP8", "Delivered", dt.date(2026, 3, 5), march(9, 1), march(9, 2), "manual", None),
    (6, "SHP7", "Cancelled", None, march(9, 1), march(9, 2), "manual", None),
    (7, "SHP6", "Delayed", None, march(9, 1), march(9, 2), "manual", None),
    (8, None, "Delayed", None, march(9, 1), march(9, 2), "manual", None),
]


@pytest.mark.parametrize("events", [LATE_EVENTS, LATE_EVENTS[::-1]], ids=["in order", "backwards"])
def test_late_alerts_resume_and_keep_the_first_late_event(spark, tmp_path, events):
    expected = [("SHP9", "2026-03-04"), ("SHP9", "2026-03-05"), ("SHP9", None), ("SHP8", "2026-03-05"), ("SHP7", "2026-03-05"), ("SHP6", None)]
    shipments = shipments_df(
        spark, [(k, "C", "W", 1, "2026-03-01", day, None, "In Transit", "1.00", "1.00", "North") for k, day in expected]
    )
    landing, table, checkpoint = (str(tmp_path / name) for name in ("in", "alerts", "ck"))
    for part in (events[:2], events[2:]):  # the job stops between the two and resumes
        land(spark, part[:1], landing)
        land(spark, part[1:], landing)
        status.start_late_alerts(spark, landing, shipments, table, checkpoint).awaitTermination()
    alerts = [tuple(row) for row in status.read_late_alerts(spark, table).collect()]
    assert alerts == [("SHP9", 2, "Delayed", march(8, 9), dt.date(2026, 3, 5), 2)]

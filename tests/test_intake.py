"""The daily intake: its result on a few rows, stops at every point, and any split into runs.
All shipments, feed lines and events are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import golden_sources
from pyspark.sql import functions as F
from test_feed_and_events import feed_df, line
from waybill import schemas
from waybill.plans import intake
from waybill.sources.versions import Change, VersionedTables

LINES = [
    line(2),
    line(3, shipment_date="2026-04-01", destination_region="South"),
    line(4, shipping_cost="ten"),
    line(2),
]


def event(update_id, shipment_id, status, day, arrived=None):
    time = dt.datetime(2026, 4, day)
    return (update_id, shipment_id, status, dt.date(2026, 4, arrived) if arrived else None, time, time, "manual", None)


EVENTS = [
    event(1, "F2", "Delivered", 9, 8),  # a shipment that only the feed brings
    event(2, "SHP5", "Delayed", 3),
    event(3, "SHP5", "Delivered", 7, 7),
    event(4, "SHP5", "In Transit", 5),  # older than what is known
    event(5, "GONE", "Delivered", 5, 5),
    event(3, "SHP5", "Delivered", 7, 7),
]


def run(spark, folder, name="monday", lines=LINES, events=EVENTS):
    store = VersionedTables(spark, str(folder))
    updates = spark.createDataFrame(events, schemas.SHIPMENT_UPDATES)
    result = intake.run_intake(store, name, golden_sources(spark), feed_df(spark, lines), updates)
    return store, sorted(result.collect(), key=str)


def rows(store, table):
    return sorted(store.read(table).collect(), key=str)


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """The store and mart of a run that nothing stopped."""
    return run(spark, tmp_path_factory.mktemp("whole"))


def test_each_table_after_a_run(whole):
    store, mart_rows = whole
    shipments = {row.shipment_id: (row.status, row.actual_delivery_date) for row in rows(store, "shipments")}
    assert len(rows(store, "shipments")) == len(shipments) == 9
    assert shipments["SHP5"] == ("Delivered", dt.date(2026, 4, 7))
    assert shipments["F2"] == ("Delivered", dt.date(2026, 4, 8))
    assert shipments["F3"] == ("In Transit", None)
    assert [(row.line_no, row.reason) for row in rows(store, "quarantine")] == [(4, "shipping_cost")]
    assert [row.update_id for row in rows(store, "unknown_events")] == [5]
    totals = {row.destination_region: (row.total_shipments, row.delivered_shipments) for row in mart_rows}
    assert totals == {"North": (5, 3), "South": (3, 2), "East": (1, 0)}


@pytest.mark.parametrize("steps", range(5))
@pytest.mark.parametrize("written", [False, True], ids=["before writing", "before the journal entry"])
def test_a_stopped_run_goes_on_where_it_was(spark, tmp_path, monkeypatch, whole, steps, written):
    """The run stops in its step number ``steps``, once with all its rows written."""
    commit, done = VersionedTables.commit, []

    def stopping(store, name, step, changes):
        if len(done) == steps:
            if written:
                for table, change in changes.items():
                    change.rows.write.parquet(f"{tmp_path}/{table}/left-over")
            raise InterruptedError(step)
        done.append(step)
        commit(store, name, step, changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTables, "commit", stopping)
        run(spark, tmp_path)
    store, mart_rows = run(spark, tmp_path)
    assert mart_rows == whole[1]
    assert rows(store, "shipments") == rows(whole[0], "shipments")


def test_any_split_into_runs_gives_the_same_tables(spark, tmp_path, whole):
    """Events come before their shipment, lines and events come again, and late ones are old."""
    run(spark, tmp_path, "first", LINES[2:3], EVENTS[2:])
    run(spark, tmp_path, "second", LINES[1:2], EVENTS[:2])
    store, mart_rows = run(spark, tmp_path, "third")
    assert mart_rows == whole[1]
    for table in ("shipments", "quarantine", "unknown_events", "latest_events"):
        assert rows(store, table) == rows(whole[0], table)


def test_only_changed_months_are_written(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    intake.load_shipments(store, golden_sources(spark).shipments)
    before = set(store.read("shipments").inputFiles())
    intake.apply_events(store, "tuesday", spark.createDataFrame(EVENTS[1:2], schemas.SHIPMENT_UPDATES))
    kept = before & set(store.read("shipments").inputFiles())
    assert {file.split("table_part=")[1].split("/")[0] for file in before - kept} == {"month-2026-03"}
    assert len(kept) == len(before) - 1
    # The same events again change nothing.
    now = set(store.read("shipments").inputFiles())
    intake.apply_events(store, "wednesday", spark.createDataFrame(EVENTS[1:2], schemas.SHIPMENT_UPDATES))
    assert set(store.read("shipments").inputFiles()) == now


def test_versions_append_replace_and_empty(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))

    def frame(*ids):
        return spark.createDataFrame([(k, "a" if k < 5 else "b") for k in ids], "id long, letter string")

    store.commit("r", "1", {"t": Change(frame(1, 7), part=F.col("letter"))})
    store.commit("r", "2", {"t": Change(frame(2), [], F.col("letter"))})
    assert [row.id for row in rows(store, "t")] == [1, 2, 7]
    assert [row.id for row in store.read("t", ["b"]).collect()] == [7]
    store.commit("r", "3", {"t": Change(frame(3), ["a"], F.col("letter"))})
    assert [row.id for row in rows(store, "t")] == [3, 7]
    store.commit("r", "4", {"t": Change(frame(3).where("false"))})
    assert store.holds("t") and store.done("r", "4") and rows(store, "t") == []


def test_a_table_without_parts_is_written_without_a_shuffle(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    store.commit("monday", "load", {"numbers": Change(spark.range(0, 40, 1, 4))})
    assert len(store.read("numbers").inputFiles()) == 4
    assert store.read("numbers").count() == 40

"""Planning jobs on rows made up for the tests, with expected values worked out by hand."""

import datetime as dt
import functools
from decimal import Decimal

from fixtures import golden_sources, shipments_df
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill import queries, schemas
from waybill.operators import planning, updates
from waybill.plans import quarantine
from waybill.sources.sinks import read_partitioned


def row(sid="S1", cust="CUST000001", wh="WH021", carrier=7, shipped="2026-01-05", expected="2026-01-08",
        actual=None, status="In Transit", kg="2.00", cost="10.00", region="North"):
    return (sid, cust, wh, carrier, shipped, expected, actual, status, kg, cost, region)


def test_backlog_counts_open_days(spark):
    rows = [
        row("A", shipped="2025-12-01", actual="2026-01-02"),  # open on 1 January only
        row("B", shipped="2026-01-02", actual="2026-01-02"),  # arrived the same day: never open
        row("C", shipped="2026-01-02"), row("C", shipped="2026-01-02"),  # one row, stored twice
        row("D", shipped="2026-01-01", status="Cancelled"),
        row("E", shipped="2026-01-03", wh="nowhere"), row("F", shipped=None),
    ]
    out = planning.warehouse_daily_backlog(
        shipments_df(spark, rows), golden_sources(spark).warehouses, dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    ).collect()
    assert len(out) == 3 * 4
    found = {(r["warehouse_id"], r["day"].day): r["open_shipments"] for r in out if r["open_shipments"]}
    assert found == {("WH021", 1): 1, ("WH021", 2): 1, ("WH021", 3): 1, (None, 3): 1}
    assert {r["capacity_used"] for r in out if r["warehouse_id"] == "WH021"} == {1 / 400}


def test_churn_gap_excludes_equality(spark):
    days = {"late": ["01-01", "01-03", "01-03"], "equal": ["01-01", "01-04"], "once": ["01-01"]}
    rows = [row(cust=c, shipped=f"2026-{d}") for c, ds in days.items() for d in ds]
    out = planning.customer_churn_gap(shipments_df(spark, rows), dt.date(2026, 1, 13)).collect()
    assert [tuple(r) for r in out] == [("late", 2, dt.date(2026, 1, 3), 2.0, 10, 5.0)]


def test_freight_audit_finds_the_odd_bill(spark):
    costs = ["10.00", "11.00", "12.00", "13.00", "90.00"]
    rows = [row(f"S{i}", kg=f"2.{i}0", cost=c) for i, c in enumerate(costs)] + [row("other", kg="3.00", cost="90.00")]
    (found,) = planning.freight_cost_audit(shipments_df(spark, rows)).collect()
    assert (found["shipment_id"], found["typical_cost"], found["spread"], found["difference"]) == (
        "S4", Decimal("12.0000"), Decimal("1.0000"), Decimal("78.0000")
    )


def test_late_risk_with_nothing_to_learn_from(spark):
    out = planning.late_delivery_risk(shipments_df(spark, [row(shipped="2026-06-02", carrier=None)])).collect()
    assert [r["late_risk"] for r in out] == [0.5]


def test_late_risk_beats_a_constant_and_is_calibrated(spark, sf_dir):
    scored = queries.late_delivery_risk(spark, sf_dir).cache()
    assert scored.where("late_risk is null or late_risk not between 0 and 1").count() == 0
    past = (
        spark.read.parquet(f"{sf_dir}/shipments.parquet")
        .distinct()
        .where("shipment_date < '2026-06-01' and actual_delivery_date < '2026-06-01'")
        .withColumn("late", (F.col("actual_delivery_date") > F.col("expected_delivery_date")).cast("int"))
        .where("late is not null")
    )
    share = past.agg(F.avg("late")).first()[0]
    model, constant = scored.where("late is not null").agg(
        F.avg(F.pow(F.col("late_risk") - F.col("late"), 2)), F.avg(F.pow(F.lit(share) - F.col("late"), 2))
    ).first()
    assert model <= 1.05 * constant
    known = past.groupBy("carrier_id").agg(F.avg("late").alias("share"), F.count("*").alias("n")).where("n >= 1000")
    per_carrier = scored.groupBy("carrier_id").agg(F.avg("late_risk").alias("risk")).join(known, "carrier_id").collect()
    assert per_carrier and all(abs(r["risk"] - r["share"]) < 0.05 for r in per_carrier)


def test_late_risk_keeps_each_carriers_own_share(spark):
    """Carriers always or never late, over many destinations, one of them new, beside a larger one in between."""
    def rows(carrier, region, n, shipped, late):
        return spark.range(n).selectExpr(
            f"concat('{carrier}-{region}-{shipped}-', id) as shipment_id", "'C' as customer_id", "'W' as warehouse_id",
            f"{carrier}L as carrier_id", f"date'{shipped}' as shipment_date", f"date'{shipped}' + 3 as expected_delivery_date",
            f"date'{shipped}' + if({late}, 5, 2) as actual_delivery_date", "'Delivered' as status",
            "2.00BD as package_weight_kg", "1.00BD as shipping_cost", f"'{region}' as destination_region",
        )
    parts = [rows(7, f"R{k}", 55, "2026-03-01", "true") for k in range(20)]
    parts += [rows(9, f"R{k}", 55, "2026-03-01", "false") for k in range(20)]
    parts += [rows(12, "R1", 4000, "2026-03-01", "id % 4 = 0"), rows(12, "R2", 500, "2026-03-01", "true")]
    parts += [rows(c, r, 30, "2026-06-02", "false") for c in (7, 9) for r in ("R1", "new")]
    parts += [rows(12, "R2", 300, "2026-06-02", "false"), rows(20, "R2", 5, "2026-06-02", "false")]
    out = planning.late_delivery_risk(functools.reduce(DataFrame.unionByName, parts))
    risk = {r["carrier_id"]: r["risk"] for r in out.groupBy("carrier_id").agg(F.avg("late_risk").alias("risk")).collect()}
    overall = (1100 + 1000 + 500) / 6700
    assert abs(risk[7] - 1) < 0.05 and risk[9] < 0.05 and abs(risk[12] - 1500 / 4500) < 0.05
    assert abs(risk[20] - overall) < 1e-9 and out.where("late_risk not between 0 and 1").count() == 0


def test_hotspots_find_the_late_weekday(spark):
    rows = [row(f"M{k}", shipped="2026-01-05", actual="2026-01-09" if k < 30 else "2026-01-07") for k in range(40)]
    rows += [row(f"T{k}", shipped="2026-01-06", actual="2026-01-07") for k in range(160)]
    rows += [row("M0", shipped="2026-01-05", actual="2026-01-09"), row("open")]  # a repeat, and one under way
    out = planning.late_hotspots(shipments_df(spark, rows)).collect()
    assert len(out) == 8 and all("weekday" in r["grouped_by"] for r in out)
    alone = next(r for r in out if r["grouped_by"] == "weekday")
    assert tuple(alone) == ("weekday", None, None, None, 1, 40, 30, 0.75, 0.15)
    assert planning.late_hotspots(shipments_df(spark, [])).count() == 0


def test_month_end_report_misses_late_events(spark):
    utc = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    events = [
        (1, "S1", "In Transit", utc("2026-01-30T10:00"), utc("2026-01-30T11:00")),
        (2, "S1", "Delivered", utc("2026-01-31T23:59"), utc("2026-02-01T00:00")),  # received at the close: too late
        (2, "S1", "Delivered", utc("2026-01-31T23:59"), utc("2026-02-01T00:00")),
        (3, "unknown", "Delayed", utc("2026-02-01T00:00"), utc("2026-02-01T01:00")),  # belongs to February
        (4, None, "Delayed", utc("2026-01-02T00:00"), utc("2026-01-02T00:00")),
    ]
    df = spark.createDataFrame(
        events, "update_id long, shipment_id string, status string, event_time timestamp, received_at timestamp"
    )
    stored = shipments_df(spark, [row("S1"), row("S1"), row("S1", region=None)])
    out = updates.month_end_restatement(df, stored, dt.date(2026, 1, 1), dt.date(2026, 2, 1)).collect()
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert {tuple(r) for r in out} == {
        (january, region, status, *counts)
        for region in ("North", None)
        for status, counts in (("In Transit", (1, 0, -1)), ("Delivered", (0, 1, 1)))
    } | {(february, "North", "Delivered", 1, 1, 0), (february, None, "Delivered", 1, 1, 0), (february, None, "Delayed", 1, 1, 0)}
    assert updates.month_closes(dt.date(2025, 12, 1), dt.date(2026, 1, 1)) == [
        (dt.date(2025, 12, 1), utc("2026-01-01T00:00")), (january, utc("2026-02-01T00:00"))
    ]


def test_transitions_join_repeated_statuses(spark):
    at = [dt.datetime(2026, 1, 1, h) for h in range(6)]
    events = [(1, "X", at[0]), (1, "X", at[0]), (2, "X", at[1]), (3, "Y", at[3]), (4, "X", at[5])]
    df = spark.createDataFrame(
        [(i, "S1", status, when) for i, status, when in events],
        "update_id long, shipment_id string, status string, event_time timestamp",
    )
    out = {tuple(r) for r in updates.status_transition_times(df).collect()}
    assert out == {("X", "Y", 1, 3.0, 3.0, 3.0), ("Y", "X", 1, 2.0, 2.0, 2.0)}


def test_quarantine_publishes_only_sound_rows(spark, tmp_path):
    sources = golden_sources(
        spark,
        [
            row("good"), row("good"), row("nokey", cust=None), row("free", kg="0.00"), row("lost", carrier=None),
            row("two", cost="1.00"), row("two", cost="2.00"), row("half", cost="1.00"), row("half", cost="-1.00"),
        ],
    )
    spark.sql(f"CREATE DATABASE quarantine_test LOCATION '{tmp_path}/db'")
    out = quarantine.run_with_quarantine(spark, sources, f"{tmp_path}/out", "quarantine_test.bad").collect()
    assert sorted((r["shipment_id"], r["copies"], r["reason"] or "") for r in out) == [
        ("free", 1, "invalid_measure"), ("good", 2, ""), ("half", 1, ""), ("half", 1, "invalid_measure"),
        ("lost", 1, "missing_reference"), ("nokey", 1, "missing_key"),
        ("two", 1, "conflicting_versions"), ("two", 1, "conflicting_versions"),
    ]
    published = read_partitioned(spark, f"{tmp_path}/out")
    assert published.columns == schemas.PROCESSED.fieldNames()
    assert sorted(r["shipment_id"] for r in published.collect()) == ["good", "half"]
    assert spark.table("quarantine_test.bad").count() == 6

"""Golden results on the seven-shipment fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import golden_sources
from waybill.operators import quality, reports
from waybill.plans import etl, mart


def by_id(rows, key="shipment_id"):
    return {r[key]: r for r in rows}


def test_delivery_metrics_and_sequence(spark):
    processed = etl.processed_shipments(golden_sources(spark)).collect()
    rows = by_id(processed)
    expected = {
        # id: delivery_days, delay_days, on_time, cost_per_kg, number, previous
        "SHP1": (3, 0, 1, Decimal("50"), 1, None),
        "SHP2": (6, 1, 0, Decimal("33.3333333333333"), 2, dt.date(2026, 1, 5)),
        "SHP3": (8, 4, 0, Decimal("25.05"), 3, dt.date(2026, 1, 5)),
        "SHP4": (3, -1, 1, Decimal("0"), 1, None),
        "SHP5": (None, None, None, Decimal("20.0025"), 2, dt.date(2026, 2, 10)),
        "SHP6": (None, None, None, Decimal("18"), 3, dt.date(2026, 3, 1)),
        "SHP7": (4, 2, 0, Decimal("15"), 4, dt.date(2026, 1, 30)),
    }
    assert set(rows) == set(expected)
    for sid, (days, delay, on_time, per_kg, number, previous) in expected.items():
        r = rows[sid]
        assert r["delivery_days"] == days, sid
        assert r["delay_days"] == delay, sid
        assert r["on_time_flag"] == on_time, sid
        assert r["shipping_cost_per_kg"] == per_kg, sid
        assert r["customer_shipment_number"] == number, sid
        assert r["previous_shipment_date"] == previous, sid
    assert len(processed[0]) == 26


def test_processed_column_order(spark):
    processed = etl.processed_shipments(golden_sources(spark))
    assert processed.columns[:4] == ["carrier_id", "warehouse_id", "customer_id", "shipment_id"]
    assert processed.columns[-2:] == ["customer_shipment_number", "previous_shipment_date"]
    assert dict(processed.dtypes)["shipping_cost_per_kg"] == "decimal(25,13)"


def test_mart_flags(spark):
    enriched = by_id(mart.shipments_enriched(golden_sources(spark)).collect())
    assert [enriched[s]["is_delayed"] for s in ("SHP1", "SHP2", "SHP3", "SHP4", "SHP5", "SHP6", "SHP7")] == [
        0, 1, 1, 0, 0, 0, 1
    ]
    assert [enriched[s]["is_cancelled"] for s in ("SHP5", "SHP6")] == [0, 1]
    assert enriched["SHP4"]["delivery_delay_days"] == -1


def test_performance_mart(spark):
    rows = mart.performance_mart(mart.shipments_enriched(golden_sources(spark))).collect()
    got = [tuple(r) for r in rows]
    assert got == [
        ("East", 1, 0, 0, 1, Decimal("900.00"), Decimal("900.00"), None, None),
        ("North", 4, 2, 3, 0, Decimal("142.63"), Decimal("570.50"), Decimal("1.75"), Decimal("150.00")),
        ("South", 2, 1, 0, 0, Decimal("40.01"), Decimal("80.01"), Decimal("-1.00"), Decimal("0.00")),
    ]


def test_carrier_report(spark):
    report = reports.carrier_performance(etl.processed_shipments(golden_sources(spark)))
    top = [tuple(r) for r in reports.top_carriers(report).collect()]
    assert top == [
        (1, "Finch Freight", Decimal("900.00"), None),
        (2, "Heron Cargo", Decimal("350.50"), 2.0),
        (3, "Otter Vans", Decimal("220.00"), 1.5),
        (4, "Plover Air", Decimal("80.01"), -1.0),
    ]


def test_regional_report(spark):
    report = reports.regional_performance(etl.processed_shipments(golden_sources(spark)))
    first = [tuple(r) for r in reports.first_regions(report).collect()]
    assert first == [
        (1, "East", Decimal("900.00"), None, None),
        (2, "North", Decimal("570.50"), 1.75, 0.25),
        (3, "South", Decimal("80.01"), -1.0, 1.0),
    ]


def test_quality_report_and_gate_pass(spark):
    sources = golden_sources(spark)
    report = quality.quality_report(sources.shipments, etl.processed_shipments(sources))
    gate = quality.quality_gate(report).first().asDict()
    assert gate == {
        "gate_status": "pass",
        "source_rows": 7,
        "processed_rows": 7,
        "missing_customers": 0,
        "missing_warehouses": 0,
        "missing_carriers": 0,
    }


def test_model_tests_all_pass(spark):
    results = mart.run_model_tests(mart.lazy_models(golden_sources(spark))).collect()
    assert len(results) == 11
    assert all(r["passed"] for r in results)


def test_run_etl_publishes_partitions(spark, tmp_path):
    out = str(tmp_path / "processed")
    result = etl.run_etl(spark, golden_sources(spark), out, show=False)
    assert result.gate["gate_status"] == "pass"
    parts = {
        (r["destination_region"], r["shipment_year"], r["shipment_month"]): r["rows"]
        for r in etl.published_partitions(spark, out).collect()
    }
    assert parts == {
        ("East", 2026, 6): 1,
        ("North", 2026, 1): 3,
        ("North", 2026, 2): 1,
        ("South", 2026, 2): 1,
        ("South", 2026, 3): 1,
    }
    assert [r["carrier_name"] for r in result.top_carriers.collect()] == ["Finch Freight", "Heron Cargo", "Otter Vans", "Plover Air"]
    assert result.first_regions.count() == 3


def test_mart_sums_equal_input_rows(spark):
    sources = golden_sources(spark)
    total = mart.performance_mart(mart.shipments_enriched(sources)).agg(F.sum("total_shipments")).first()[0]
    assert total == sources.shipments.count()

"""Edge cases of the cleaning, metrics, measures, gate and ordering rules.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fixtures import GOLDEN_CARRIERS, GOLDEN_SHIPMENTS, golden_sources, shipments_df
from waybill import schemas
from waybill.functions import measures
from waybill.operators import cleaning, quality, reports
from waybill.plans import etl, mart
from waybill.sources.tables import Sources


def base(**changes) -> tuple:
    row = dict(
        zip(
            schemas.SHIPMENT_COLUMNS,
            ("SHPX", "CUST000001", "WH021", 7, "2026-01-05", "2026-01-08", "2026-01-08", "Delivered", "2.00", "10.00", "North"),
        )
    )
    row.update(changes)
    return tuple(row[c] for c in schemas.SHIPMENT_COLUMNS)


def test_dedup_before_filters_drops_the_shipment(spark):
    # The preferred copy has weight 0, so the shipment disappears entirely.
    rows = [base(package_weight_kg="0.00", status="A"), base(status="B")]
    df = shipments_df(spark, rows)
    out = etl.clean_shipments(df, order_by=[F.col("status").asc()])
    assert out.count() == 0


def test_default_survivor_is_least_row(spark):
    rows = [base(status="Delivered"), base(status="Cancelled"), base(status="Delivered")]
    out = cleaning.deduplicate(shipments_df(spark, rows)).collect()
    assert len(out) == 1 and out[0]["status"] == "Cancelled"


def test_null_ids_form_one_group(spark):
    rows = [base(shipment_id=None, status="A"), base(shipment_id=None, status="B"), base(shipment_id="x")]
    assert cleaning.deduplicate(shipments_df(spark, rows)).count() == 2


def test_required_keys_keep_null_carrier_and_empty_strings(spark):
    rows = [base(carrier_id=None), base(customer_id=""), base(warehouse_id=None), base(shipment_id=None)]
    assert cleaning.require_keys(shipments_df(spark, rows)).count() == 2


def test_valid_measures_boundaries(spark):
    rows = [
        base(shipping_cost="0.00"),
        base(package_weight_kg="0.00"),
        base(shipping_cost="-1.00"),
        base(package_weight_kg=None),
        base(shipping_cost=None),
    ]
    assert cleaning.keep_valid_measures(shipments_df(spark, rows)).count() == 1


def test_actual_without_expected(spark):
    df = shipments_df(spark, [base(expected_delivery_date=None)])
    row = etl.with_delivery_metrics(df).first()
    assert row["delay_days"] is None and row["on_time_flag"] == 0
    flags = mart.enrich_shipments(df, golden_sources(spark).customers, golden_sources(spark).warehouses,
                                  golden_sources(spark).carriers).first()
    assert flags["is_delayed"] == 0


def test_lower_case_cancelled_is_not_cancelled(spark):
    s = golden_sources(spark)
    df = shipments_df(spark, [base(status="cancelled")])
    assert mart.enrich_shipments(df, s.customers, s.warehouses, s.carriers).first()["is_cancelled"] == 0


def test_average_rounds_once(spark):
    # 10,000 rows at 0.01 and 10,001 at 0.00: the exact mean 0.0049997... is 0.00.
    rows = [(Decimal("0.01"),)] * 10_000 + [(Decimal("0.00"),)] * 10_001
    df = spark.createDataFrame(rows, "shipping_cost decimal(12,2)")
    assert df.agg(measures.avg_shipping_cost()).first()[0] == Decimal("0.00")


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 1000), (-5, 1000), (1, 3), (-2, 3), (201, 200)], "n long, d long")
    got = [r[0] for r in df.select(measures.rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.33"), Decimal("-0.67"), Decimal("1.01")]


def test_rate_over_hundred_and_zero_denominator(spark):
    rows = mart.performance_mart(mart.shipments_enriched(golden_sources(spark))).collect()
    rates = {r["destination_region"]: r["delay_rate_pct"] for r in rows}
    assert rates["North"] == Decimal("150.00") and rates["East"] is None


def test_null_destination_order(spark):
    rows = [base(shipment_id="a", destination_region=None), base(shipment_id="b", destination_region="East")]
    s = golden_sources(spark, [])
    s = Sources(shipments_df(spark, rows), s.customers, s.warehouses, s.carriers)
    mart_rows = [r["destination_region"] for r in mart.performance_mart(mart.shipments_enriched(s)).collect()]
    assert mart_rows == ["East", None]
    regional = reports.regional_performance(etl.processed_shipments(s))
    assert [r["destination_region"] for r in reports.first_regions(regional).collect()] == [None, "East"]
    tests = {(r["model"], r["column_name"], r["test"]): r for r in mart.run_model_tests(mart.lazy_models(s)).collect()}
    assert not tests[("fct_shipment_performance", "destination_region", "not_null")]["passed"]


def test_strict_dates_raise_and_lenient_dates_are_null(spark):
    df = spark.createDataFrame([("2026-02-30", "2026-03-01", None)], "shipment_date string, expected_delivery_date string, actual_delivery_date string")
    with pytest.raises(PySparkException):
        cleaning.normalize_dates(df).collect()
    assert cleaning.normalize_dates(df, lenient=True).first()["shipment_date"] is None


def test_duplicated_carrier_fans_out_and_fails_gate(spark):
    s = golden_sources(spark)
    carriers = spark.createDataFrame(GOLDEN_CARRIERS + [GOLDEN_CARRIERS[0]], schemas.CARRIERS)
    s = Sources(s.shipments, s.customers, s.warehouses, carriers)
    processed = etl.processed_shipments(s)
    assert processed.count() == 9
    gate = quality.quality_gate(quality.quality_report(s.shipments, processed)).first()
    assert gate["gate_status"] == "count_mismatch"
    tests = {(r["model"], r["column_name"], r["test"]): r["failures"] for r in mart.run_model_tests(mart.lazy_models(s)).collect()}
    assert tests[("int_shipments_enriched", "shipment_id", "unique")] == 2


def test_drop_and_fanout_cancel_out(spark):
    s = golden_sources(spark)
    rows = GOLDEN_SHIPMENTS[:6] + [("SHP7", "CUST000001", "WH034", 9, "2026-02-01", "2026-02-03", "2026-02-05", "Delayed", "0.00", "120.00", "North")]
    carriers = spark.createDataFrame(GOLDEN_CARRIERS + [GOLDEN_CARRIERS[3]], schemas.CARRIERS)
    s = Sources(shipments_df(spark, rows), s.customers, s.warehouses, carriers)
    counts = quality.reconcile_counts(s.shipments, etl.processed_shipments(s)).first()
    assert counts["counts_match"]


def test_named_parent_missing_counts_but_is_no_orphan(spark):
    s = golden_sources(spark)
    customers = spark.createDataFrame(
        [("CUST000001", None, None, None, None, None), ("CUST000002", "Customer 2", None, None, None, None)],
        schemas.CUSTOMERS,
    )
    s = Sources(s.shipments, customers, s.warehouses, s.carriers)
    missing = quality.missing_references(etl.processed_shipments(s)).first()
    assert missing["missing_customers"] == 4
    orphans = {r["fk_column"]: r["orphan_rows"] for r in quality.orphan_shipments(s.shipments, customers, s.warehouses, s.carriers).collect()}
    assert orphans["customer_id"] == 0


def test_count_check_wins_over_missing_references(spark):
    report = spark.createDataFrame([(10, 9, 1, 0, 0)], "source_rows long, processed_rows long, missing_customers long, missing_warehouses long, missing_carriers long")
    assert quality.quality_gate(report).first()["gate_status"] == "count_mismatch"
    with pytest.raises(quality.QualityGateError, match="count_mismatch"):
        quality.enforce(quality.quality_gate(report).first().asDict())


def test_empty_shipments(spark, tmp_path):
    s = golden_sources(spark, [])
    report = quality.quality_report(s.shipments, etl.processed_shipments(s)).first()
    assert tuple(report) == (0, 0, 0, 0, 0)
    result = etl.run_etl(spark, s, str(tmp_path / "out"), show=False)
    assert result.gate["gate_status"] == "pass"
    assert result.top_carriers.count() == 0 and result.first_regions.count() == 0


def test_failed_gate_leaves_earlier_output(spark, tmp_path):
    out = str(tmp_path / "out")
    etl.run_etl(spark, golden_sources(spark), out, show=False)
    before = sorted(p.name for p in (tmp_path / "out").iterdir())
    rows = GOLDEN_SHIPMENTS + [("SHP8", None, "WH021", 7, "2026-01-05", "2026-01-08", None, "In Transit", "1.00", "1.00", "West")]
    with pytest.raises(quality.QualityGateError):
        etl.run_etl(spark, golden_sources(spark, rows), out, show=False)
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == before


def test_rerun_replaces_stale_partitions(spark, tmp_path):
    out = str(tmp_path / "out")
    etl.run_etl(spark, golden_sources(spark), out, show=False)
    etl.run_etl(spark, golden_sources(spark, GOLDEN_SHIPMENTS[3:5]), out, show=False)
    parts = {r["destination_region"] for r in etl.published_partitions(spark, out).collect()}
    assert parts == {"South"}


def test_window_ignores_input_partitioning(spark):
    s = golden_sources(spark)
    a = etl.processed_shipments(s).select("shipment_id", "customer_shipment_number", "previous_shipment_date")
    shuffled = Sources(s.shipments.repartition(5), s.customers, s.warehouses, s.carriers)
    b = etl.processed_shipments(shuffled).select("shipment_id", "customer_shipment_number", "previous_shipment_date")
    assert sorted(a.collect()) == sorted(b.collect())


def test_sequence_numbers_are_one_to_n(spark):
    s = golden_sources(spark)
    per = etl.processed_shipments(s).groupBy("customer_id").agg(
        F.count("*").alias("n"), F.min("customer_shipment_number").alias("lo"), F.max("customer_shipment_number").alias("hi"),
        F.count_distinct("customer_shipment_number").alias("distinct"),
    )
    for r in per.collect():
        assert (r["lo"], r["hi"], r["distinct"]) == (1, r["n"], r["n"])


def test_dates_outside_scan_bounds_are_read(spark, tmp_path):
    from waybill.sources import ranged

    rows = [base(shipment_id="a", shipment_date="2020-01-01"), base(shipment_id="b", shipment_date=None),
            base(shipment_id="c", shipment_date="2030-01-01"), base(shipment_id="d")]
    path = str(tmp_path / "s")
    shipments_df(spark, rows).write.parquet(path)
    got = ranged.read_ranged(spark, path, schemas.SHIPMENTS, "shipment_date", dt.date(2026, 1, 1), dt.date(2026, 7, 1), 8)
    assert sorted(r["shipment_id"] for r in got.collect()) == ["a", "b", "c", "d"]
    assert len(ranged.range_predicates("shipment_date", dt.date(2026, 1, 1), dt.date(2026, 7, 1), 8)) == 8


def test_rollup_equals_row_level_measures_with_fanout(spark):
    from fixtures import GOLDEN_CUSTOMERS, GOLDEN_WAREHOUSES

    s = golden_sources(spark)
    fanned = Sources(
        s.shipments,
        spark.createDataFrame(GOLDEN_CUSTOMERS + [GOLDEN_CUSTOMERS[0]], schemas.CUSTOMERS),
        spark.createDataFrame(GOLDEN_WAREHOUSES + [GOLDEN_WAREHOUSES[2]], schemas.WAREHOUSES),
        spark.createDataFrame(GOLDEN_CARRIERS + [(7, "Heron Cargo Freight", "Economy")], schemas.CARRIERS),
    )
    enriched = mart.shipments_enriched(fanned)
    checks = [
        (mart.regional_mart(fanned), mart.performance_mart(enriched)),
        (mart.monthly_regional_rollup(fanned), mart.monthly_regional_trend(enriched)),
        (mart.carrier_region_rollup(fanned), mart.carrier_region_performance(enriched)),
        (mart.warehouse_rollup(fanned), mart.warehouse_performance(enriched, fanned.warehouses)),
    ]
    for rolled, row_level in checks:
        assert rolled.columns == row_level.columns
        assert sorted(rolled.collect()) == sorted(row_level.collect())


def test_report_rollups_equal_row_level_reports(spark):
    from fixtures import GOLDEN_CUSTOMERS, GOLDEN_WAREHOUSES
    from waybill.plans import etl_rollups

    s = golden_sources(spark)
    nameless = [("CUST000002", None, None, None, None, None)]
    fanned = Sources(
        s.shipments,
        spark.createDataFrame(GOLDEN_CUSTOMERS + [GOLDEN_CUSTOMERS[0]] + nameless, schemas.CUSTOMERS),
        spark.createDataFrame(GOLDEN_WAREHOUSES + [GOLDEN_WAREHOUSES[2]], schemas.WAREHOUSES),
        spark.createDataFrame(GOLDEN_CARRIERS + [(7, "Heron Cargo Freight", "Economy"), (20, None, "Standard")], schemas.CARRIERS),
    )
    processed = etl.processed_rows(fanned)
    pairs = [
        (etl_rollups.carrier_performance(fanned), reports.carrier_performance(processed)),
        (etl_rollups.regional_performance(fanned), reports.regional_performance(processed)),
        (etl_rollups.quality_report(fanned), quality.quality_report(fanned.shipments, processed)),
    ]
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    for rolled, row_level in pairs:
        assert rolled.columns == row_level.columns
        assert sorted(rolled.collect(), key=key) == sorted(row_level.collect(), key=key)
    east = {r["destination_region"]: r for r in etl_rollups.regional_performance(fanned).collect()}["East"]
    assert east["avg_delay_days"] is None and east["on_time_rate"] is None


def test_model_results_for_other_test_shapes(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", 2)], "k string, v int")
    shapes = {
        "one_pass": [("k", "not_null"), ("k", "unique"), ("v", "not_null")],
        "no_unique": [("k", "not_null"), ("v", "not_null")],
        "two_unique": [("k", "unique"), ("v", "unique"), ("v", "not_null")],
    }
    want = {("k", "not_null"): 1, ("k", "unique"): 1, ("v", "not_null"): 1, ("v", "unique"): 1}
    for name, tests in shapes.items():
        got = {(r["column_name"], r["test"]): r["failures"] for r in mart._model_results(name, df, tests).collect()}
        assert got == {key: want[key] for key in tests}, name


def test_etl_rerun_gives_the_same_rows(spark, tmp_path):
    from waybill.sources import sinks

    out = str(tmp_path / "out")
    etl.run_etl(spark, golden_sources(spark), out, show=False)
    first = sorted(sinks.read_partitioned(spark, out).collect(), key=lambda r: r["shipment_id"])
    etl.run_etl(spark, golden_sources(spark), out, show=False)
    second = sorted(sinks.read_partitioned(spark, out).collect(), key=lambda r: r["shipment_id"])
    assert first == second and len(first) == 7

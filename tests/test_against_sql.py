"""Every job with reference SQL equals it, as a multiset of rows, on the
sf0.01 tables and on the small table copy with NULLs, repeats and odd keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from waybill import queries
from waybill.operators import checks_sql, events_sql, planning_sql
from waybill.plans import daily_sql, etl_sql, intake_sql, mart_sql
from waybill.sources import feed_sql

CASES = {
    "ranged_shipment_scan": etl_sql.RANGED_SHIPMENT_SCAN_SQL,
    "dedup_shipments": etl_sql.DEDUP_SHIPMENTS_SQL,
    "required_keys_filter": etl_sql.REQUIRED_KEYS_FILTER_SQL,
    "valid_measures_filter": etl_sql.VALID_MEASURES_FILTER_SQL,
    "clean_shipments": etl_sql.CLEAN_SHIPMENTS_SQL,
    "star_join": etl_sql.STAR_JOIN_SQL,
    "delivery_metrics": etl_sql.DELIVERY_METRICS_SQL,
    "customer_sequence": etl_sql.CUSTOMER_SEQUENCE_SQL,
    "processed_shipments": etl_sql.PROCESSED_SHIPMENTS_SQL,
    "partitioned_output": etl_sql.PARTITIONED_OUTPUT_SQL,
    "etl_run": etl_sql.ETL_RUN_SQL,
    "quarantine_run": etl_sql.QUARANTINE_RUN_SQL,
    "daily_run": daily_sql.DAILY_RUN_SQL,
    "intake_run": intake_sql.INTAKE_RUN_SQL,
    "source_load": etl_sql.SOURCE_LOAD_SQL,
    "csv_export": feed_sql.CSV_EXPORT_SQL,
    "feed_ingest": feed_sql.FEED_INGEST_SQL,
    "feed_validation": feed_sql.FEED_VALIDATION_SQL,
    "carrier_key_assignment": feed_sql.CARRIER_KEY_ASSIGNMENT_SQL,
    "status_update_merge": events_sql.STATUS_UPDATE_MERGE_SQL,
    "stg_shipments": mart_sql.STG_SHIPMENTS_SQL,
    "stg_customers": mart_sql.STG_CUSTOMERS_SQL,
    "stg_carriers": mart_sql.STG_CARRIERS_SQL,
    "stg_warehouses": mart_sql.STG_WAREHOUSES_SQL,
    "shipments_enriched": mart_sql.SHIPMENTS_ENRICHED_SQL,
    "performance_mart": mart_sql.PERFORMANCE_MART_SQL,
    "mart_build": mart_sql.MART_BUILD_SQL,
    "model_tests": mart_sql.MODEL_TESTS_SQL,
    "monthly_regional_trend": mart_sql.MONTHLY_REGIONAL_TREND_SQL,
    "carrier_region_performance": mart_sql.CARRIER_REGION_PERFORMANCE_SQL,
    "warehouse_performance": mart_sql.WAREHOUSE_PERFORMANCE_SQL,
    "branch_reconciliation": daily_sql.BRANCH_RECONCILIATION_SQL,
    "reconcile_counts": etl_sql.RECONCILE_COUNTS_SQL,
    "missing_references": etl_sql.MISSING_REFERENCES_SQL,
    "quality_report": etl_sql.QUALITY_REPORT_SQL,
    "quality_gate": etl_sql.QUALITY_GATE_SQL,
    "not_null_failures": checks_sql.NOT_NULL_FAILURES_SQL,
    "unique_failures": checks_sql.UNIQUE_FAILURES_SQL,
    "contract_violations": checks_sql.CONTRACT_VIOLATIONS_SQL,
    "orphan_shipments": checks_sql.ORPHAN_SHIPMENTS_SQL,
    "join_fanout": checks_sql.JOIN_FANOUT_SQL,
    "status_date_conflicts": checks_sql.STATUS_DATE_CONFLICTS_SQL,
    "duplicate_conflicts": checks_sql.DUPLICATE_CONFLICTS_SQL,
    "table_counts": etl_sql.TABLE_COUNTS_SQL,
    "carrier_performance": etl_sql.CARRIER_PERFORMANCE_SQL,
    "top_carriers": etl_sql.TOP_CARRIERS_SQL,
    "regional_performance": etl_sql.REGIONAL_PERFORMANCE_SQL,
    "first_regions": etl_sql.FIRST_REGIONS_SQL,
    "top_customers": checks_sql.TOP_CUSTOMERS_SQL,
    "carrier_cost_per_kg": checks_sql.CARRIER_COST_PER_KG_SQL,
    "customer_region_flows": checks_sql.CUSTOMER_REGION_FLOWS_SQL,
    "service_level_performance": checks_sql.SERVICE_LEVEL_PERFORMANCE_SQL,
    "customer_history_summary": checks_sql.CUSTOMER_HISTORY_SUMMARY_SQL,
    "daily_shipment_volume": checks_sql.DAILY_SHIPMENT_VOLUME_SQL,
    "overdue_backlog": checks_sql.OVERDUE_BACKLOG_SQL,
    "shipment_status_history": events_sql.SHIPMENT_STATUS_HISTORY_SQL,
    "late_deliveries_by_route": checks_sql.LATE_DELIVERIES_BY_ROUTE_SQL,
    "carrier_daily_on_time": checks_sql.CARRIER_DAILY_ON_TIME_SQL,
    "status_transition_times": events_sql.STATUS_TRANSITION_TIMES_SQL,
    "warehouse_daily_backlog": planning_sql.WAREHOUSE_DAILY_BACKLOG_SQL,
    "customer_churn_gap": planning_sql.CUSTOMER_CHURN_GAP_SQL,
    "freight_cost_audit": planning_sql.FREIGHT_COST_AUDIT_SQL,
    "late_hotspots": planning_sql.LATE_HOTSPOTS_SQL,
    "month_end_restatement": events_sql.MONTH_END_RESTATEMENT_SQL,
    "repeated_feed_files": feed_sql.REPEATED_FEED_FILES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(getattr(queries, name)(spark, sf_dir), sf_dir, CASES[name])


# Every case also runs on the small copy with NULLs, repeats and odd keys.
ODD_CASES = sorted(CASES)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table copy")
    assert_same(getattr(queries, name)(spark, odd), odd, CASES[name])


def test_processed_rows_with_hot_customers_split(spark, sf_dir):
    # Every customer above 100 rows takes the range-split path.
    from waybill.plans import etl
    from waybill.sources.tables import load_sources

    processed = etl.processed_shipments(load_sources(spark, sf_dir), ranges=16)
    assert_same(processed, sf_dir, CASES["processed_shipments"])

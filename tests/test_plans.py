"""Physical-plan checks: broadcasts, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import os

import pytest

from waybill import queries
from waybill.operators import analytics
from waybill.plans import etl, mart
from waybill.sources.tables import load_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimensions_are_broadcast(spark, small_dir):
    plan = plan_of(etl.processed_rows(load_sources(spark, small_dir)))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_mart_reads_only_the_columns_it_uses(spark, small_dir):
    plan = plan_of(mart.performance_mart(mart.shipments_enriched(load_sources(spark, small_dir))))
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert "email" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(queries.valid_measures_filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(package_weight_kg), IsNotNull(shipping_cost), GreaterThan(package_weight_kg,0.00)" in plan


def test_history_summary_has_no_window(spark, small_dir):
    plan = plan_of(analytics.customer_history_summary(load_sources(spark, small_dir).shipments))
    assert "Window" not in plan and "HashAggregate" in plan


@pytest.mark.parametrize(
    "name",
    [
        "processed_shipments",
        "performance_mart",
        "customer_sequence",
        "feed_validation",
        "status_update_merge",
        "shipment_status_history",
        "contract_violations",
        "carrier_key_assignment",
    ],
)
def test_no_python_in_plans(spark, small_dir, name):
    plan = plan_of(getattr(queries, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_month_ends_are_read_off_after_the_events_are_shuffled(spark, small_dir):
    """A shipment's row with all month ends is much wider than its events."""
    plan = plan_of(queries.month_end_restatement(spark, small_dir))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(shipment_id" in line]
    assert len(shuffles) == 2 and all("REPARTITION_BY_COL" in line for line in shuffles)

"""The approximate queries against exact brute-force answers, within the error
each one promises."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right

import duckdb
import pytest

from compare import TABLES
from waybill import queries


def exact(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def within_rank(values: list, q: float, got) -> bool:
    # The answer is one of the values and its ranks (from the values below it
    # to the values at or below it) come within 1% of n of q x n; with ties the
    # exact answer spans many ranks.
    n = len(values)
    lo, hi = bisect_left(values, got), bisect_right(values, got)
    return hi > lo and lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_quantiles_rank_error(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    rows = exact(
        sf_dir,
        "SELECT carrier_id, list(actual_delivery_date - shipment_date ORDER BY actual_delivery_date - shipment_date) "
        "FROM shipments WHERE shipment_date IS NOT NULL AND actual_delivery_date IS NOT NULL GROUP BY carrier_id",
    )
    values = {k: v for k, v in rows}
    got = queries.approx_delivery_quantiles(spark, sf_dir).collect()
    assert {r["carrier_id"] for r in got} == set(values)
    for r in got:
        vs = values[r["carrier_id"]]
        assert r["rows"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert within_rank(vs, q, r[col]), (r["carrier_id"], col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_relative_error(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    want = {
        region: (rows, distinct)
        for region, rows, distinct in exact(
            sf_dir, "SELECT destination_region, count(*), count(DISTINCT customer_id) FROM shipments GROUP BY 1"
        )
    }
    got = queries.approx_distinct_customers(spark, sf_dir).collect()
    assert {r["destination_region"] for r in got} == set(want)
    for r in got:
        rows, distinct = want[r["destination_region"]]
        assert r["rows"] == rows
        assert abs(r["distinct_customers"] - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_lag_quantiles(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    rows = exact(
        sf_dir,
        "WITH e AS (SELECT DISTINCT ON (update_id) source, "
        "(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM shipment_updates) "
        "SELECT source, list(lag ORDER BY lag), count(*) FILTER (WHERE lag > 3600), max(lag) FROM e GROUP BY source",
    )
    want = {source: (lags, late, top) for source, lags, late, top in rows}
    got = queries.update_lag_quantiles(spark, sf_dir).collect()
    assert {r["source"] for r in got} == set(want)
    for r in got:
        lags, late, top = want[r["source"]]
        assert r["events"] == len(lags) and r["late_events"] == late
        assert r["max_lag"] == pytest.approx(top)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert within_rank(lags, q, r[col]), (r["source"], col)

"""Property checks: exact rounding against Python's decimal arithmetic, and a
single window for the two per-customer history columns."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import golden_sources
from waybill.functions import measures
from waybill.plans import etl

pairs = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**12)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None)
@given(pairs, st.sampled_from([0, 2, 4]))
def test_rounded_ratio_matches_decimal(spark, rows, places):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(measures.rounded_ratio(F.col("n"), F.col("d"), places, precision=38)).collect()]
    unit = Decimal(1).scaleb(-places)
    want = [(Decimal(n) / Decimal(d)).quantize(unit, rounding=ROUND_HALF_UP) for n, d in rows]
    assert got == want


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1, 0), (None, 3)], "n long, d long")
    assert [r[0] for r in df.select(measures.rounded_ratio(F.col("n"), F.col("d"), 2)).collect()] == [None, None]


def test_one_window_for_both_history_columns(spark):
    seq = etl.with_customer_sequence(etl.processed_rows(golden_sources(spark)))
    plan = seq._jdf.queryExecution().executedPlan().toString()
    # The other windows run over one summary row per customer and range.
    over_rows = [line for line in plan.splitlines() if "Window [" in line and "shipment_date" in line]
    assert len(over_rows) == 1
    assert "row_number()" in over_rows[0] and "lag(shipment_date" in over_rows[0]

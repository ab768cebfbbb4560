"""Jobs on small folders of tables made up for the tests, with expected values worked out by hand."""

import pytest
from fixtures import GOLDEN_SHIPMENTS, golden_sources, shipments_df
from pyspark.errors import AnalysisException

from waybill import queries, schemas
from waybill.operators import quality
from waybill.plans import daily, etl
from waybill.sources import feed, ranged


@pytest.fixture
def folder(spark, tmp_path):
    """The four source tables in a folder; customers without the created_at column."""
    for name, df in golden_sources(spark).as_dict().items():
        df.drop("created_at").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_load_time_fills_a_missing_created_at(spark, folder):
    before = {row["namespace"] for row in spark.sql("SHOW DATABASES").collect()}
    counts = {r["table_name"]: r["row_count"] for r in queries.source_load(spark, folder).collect()}
    assert counts == {"shipments": 7, "customers": 3, "warehouses": 3, "carriers": 4}
    (database,) = {row["namespace"] for row in spark.sql("SHOW DATABASES").collect()} - before
    assert spark.table(f"{database}.customers").where("created_at is null").count() == 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.performance_mart, "fct_shipment_performance"),
        (queries.shipments_enriched, "int_shipments_enriched"),
        (queries.model_tests, "fct_shipment_performance"),
    ],
)
def test_jobs_store_their_tables(spark, folder, job, table):
    before = {row["namespace"] for row in spark.sql("SHOW DATABASES").collect()}
    assert job(spark, folder).count() > 0
    (database,) = {row["namespace"] for row in spark.sql("SHOW DATABASES").collect()} - before
    assert spark.catalog.tableExists(f"{database}.{table}")


def test_empty_and_missing_regions_stay_apart_in_the_report(spark, tmp_path):
    rows = [(*GOLDEN_SHIPMENTS[0][:-1], ""), (*GOLDEN_SHIPMENTS[1][:-1], None), GOLDEN_SHIPMENTS[2]]
    result = etl.run_etl(spark, golden_sources(spark, rows), f"{tmp_path}/out", show=False)
    assert {r["destination_region"] for r in result.first_regions.collect()} == {"", None, "North"}


def test_feed_without_a_valid_line_leaves_an_empty_store(spark, tmp_path):
    columns = [f.name for f in schemas.SHIPMENT_FEED.fields]
    line = {"file_name": "a.csv", "line_no": 2, "shipment_id": "S1"}
    lines = spark.createDataFrame([tuple(line.get(c) for c in columns)], schemas.SHIPMENT_FEED)
    carriers = golden_sources(spark).carriers
    done = feed.ingest_feed(spark, lines, carriers, f"{tmp_path}/store", f"{tmp_path}/quarantine")
    assert done == {"appended": 0, "quarantined": 1}
    assert feed.read_store(spark, f"{tmp_path}/store").count() == 0


def test_feed_refuses_a_store_with_other_columns(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/store")
    rows = spark.createDataFrame([("a.csv", 1)], "file_name string, line_no long")
    with pytest.raises(AnalysisException):
        feed.append_new(spark, rows, f"{tmp_path}/store")


def test_ranges_read_over_jdbc_are_plain_sql():
    import datetime as dt

    predicates = ranged.range_predicates("shipment_date", dt.date(2026, 1, 1), dt.date(2026, 1, 3), 2)
    assert predicates == [
        "shipment_date < DATE '2026-01-02' OR shipment_date IS NULL",
        "shipment_date >= DATE '2026-01-02'",
    ]
    assert ranged.read_properties({"user": "u"}) == {"preferTimestampNTZ": "true", "user": "u"}


def test_deliveries_with_dirty_rows_count_once_per_customer_copy(spark, tmp_path):
    sources = golden_sources(spark, GOLDEN_SHIPMENTS[:2])
    assert shipments_df(spark, GOLDEN_SHIPMENTS[:2]).count() == etl.processed_shipments(sources).count()


def test_daily_run_checks_refused_rows_three_times_but_builds_them_once(spark, tmp_path, monkeypatch):
    calls = []

    def noted(function):
        def call(*args, **options):
            calls.append(function.__name__)
            return function(*args, **options)

        return call

    monkeypatch.setattr(etl, "process_shipments", noted(etl.process_shipments))
    monkeypatch.setattr(quality, "quality_report", noted(quality.quality_report))
    repeated = golden_sources(spark, [*GOLDEN_SHIPMENTS, GOLDEN_SHIPMENTS[0]])
    outcomes = daily.run_daily(spark, repeated, f"{tmp_path}/out", "unused")
    assert [(o.outcome, o.attempts) for o in outcomes] == [("failed", 3), ("skipped", 0), ("skipped", 0)]
    assert calls == ["process_shipments"] + 3 * ["quality_report"]

"""Runnable jobs: each takes a session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that publish output write into a fresh folder (or catalog database) under
the session's shared folder (``spark.checkpoint.dir``) and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import delivery
from waybill.operators import analytics, cleaning, joins, planning, quality, reports, updates
from waybill.plans import daily, etl, etl_rollups, intake, mart, quarantine
from waybill.session import ensure_checkpoint_dir, new_database, new_run_dir
from waybill.sources import feed, flat_csv, ranged, sinks
from waybill.sources.tables import load_sources, read_table
from waybill.sources.versions import VersionedTables


def _shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "shipments")


# --- scans and cleaning -----------------------------------------------------


def ranged_shipment_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole shipments table read as eight shipment_date ranges."""
    return ranged.read_ranged(
        spark,
        f"{source_dir.rstrip('/')}/shipments.parquet",
        schemas.SHIPMENTS,
        "shipment_date",
        dt.date(2026, 1, 1),
        dt.date(2026, 7, 1),
        8,
    )


def dedup_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per shipment id (NULL ids one group), before any other cleaning."""
    return cleaning.deduplicate(_shipments(spark, source_dir), ["shipment_id"])


def required_keys_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows that have a shipment, customer and warehouse key."""
    return cleaning.require_keys(_shipments(spark, source_dir))


def valid_measures_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows with a positive weight and a non-negative cost."""
    return cleaning.keep_valid_measures(_shipments(spark, source_dir))


def clean_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned shipments: one row per id, then rows with missing keys or invalid measures dropped."""
    return etl.clean_shipments(_shipments(spark, source_dir))


# --- ETL branch -------------------------------------------------------------


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every shipment row with its customer, warehouse and carrier attributes (left joins, fan-out kept)."""
    s = load_sources(spark, source_dir)
    return joins.star_join(s.shipments, s.customers, s.warehouses, s.carriers)


def delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transit days, delay days, on-time flag, cost per kg, year and month of every shipment row."""
    metrics = etl.with_delivery_metrics(_shipments(spark, source_dir))
    return metrics.select("shipment_id", *list(delivery.etl_metrics()))


def customer_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's shipments numbered in date order with the previous shipment date."""
    rows = _shipments(spark, source_dir).where(F.col("customer_id").isNotNull())
    rows = rows.select("customer_id", "shipment_id", "shipment_date")
    return etl.with_customer_sequence(rows).select(
        "customer_id", "shipment_id", "shipment_date", "customer_shipment_number", "previous_shipment_date"
    )


def processed_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ETL branch's processed table: cleaned rows, dimension attributes, metrics and customer history."""
    return etl.processed_shipments(load_sources(spark, source_dir))


def partitioned_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the processed rows partitioned by region, year and month; return
    the row count of every partition read back from the folder."""
    ensure_checkpoint_dir(spark)
    out = new_run_dir(spark, "partitioned_output") + "/shipments"
    sources = load_sources(spark, source_dir)
    etl.publish(etl.processed_shipments(sources), out, sources)
    return etl.published_partitions(spark, out)


def etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ETL job; returns its gate row. On a failing gate nothing is
    written and the row names the failed check."""
    out = new_run_dir(spark, "etl_run") + "/shipments"
    result = etl.run_etl(spark, load_sources(spark, source_dir), out, raise_on_failure=False, show=True)
    return etl.gate_row_frame(spark, result.gate)


def quarantine_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every sound shipment and set the bad rows aside; one row per distinct
    shipment row with the reason against it, if any."""
    run, database = new_run_dir(spark, "quarantine_run"), new_database(spark, "quarantine_run")
    return quarantine.run_with_quarantine(
        spark, load_sources(spark, source_dir), run + "/shipments", f"{database}.shipments_quarantine"
    )


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily run (ETL, models, tests with retries); one outcome row per step."""
    run = new_run_dir(spark, "daily_run")
    outcomes = daily.run_daily(
        spark, load_sources(spark, source_dir), run + "/shipments", new_database(spark, "daily_run")
    )
    return daily.outcomes_frame(spark, outcomes)


# --- loading and export -----------------------------------------------------


def source_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four tables into managed tables of a fresh database; report the
    row counts read back."""
    database = new_database(spark, "source_load")
    loaded = {}
    load_time = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    for name in schemas.SOURCE_TABLES:
        df = read_table(spark, source_dir, name)
        stored = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet").columns
        if name == "customers" and "created_at" not in stored:
            df = cleaning.with_defaults(df.drop("created_at"), {"created_at": load_time})
        sinks.load_managed_table(spark, df, f"{database}.{name}", schemas.SCHEMAS[name])
        loaded[name] = spark.table(f"{database}.{name}")
    return reports.table_counts(loaded)


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the shipments as flat CSV with carrier names; return the records read back as text."""
    s = load_sources(spark, source_dir)
    out = new_run_dir(spark, "csv_export") + "/shipments_csv"
    flat_csv.export_flat_csv(s.shipments, s.carriers, out)
    return flat_csv.read_flat_csv(spark, out)


def _feed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "shipment_feed"), read_table(spark, source_dir, "carriers")


def feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the feed into a fresh store and quarantine; return the store."""
    ensure_checkpoint_dir(spark)
    run = new_run_dir(spark, "feed_ingest")
    lines, carriers = _feed(spark, source_dir)
    feed.ingest_feed(spark, lines, carriers, run + "/store", run + "/quarantine")
    return feed.read_store(spark, run + "/store")


def feed_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every invalid feed line, with the first field that makes it invalid,
    to a fresh quarantine table; return the table."""
    lines, carriers = _feed(spark, source_dir)
    invalid = feed.feed_quarantine(feed.validate_feed(lines, carriers))
    return sinks.materialize(invalid, f"{new_database(spark, 'feed_validation')}.feed_quarantine", "table")


def carrier_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next free surrogate ids for carrier names seen in the feed but not yet known."""
    lines, carriers = _feed(spark, source_dir)
    return feed.new_carrier_keys(lines, carriers)


def status_update_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the shipments by month, upsert the latest status events into the months
    they change, and return the stored table."""
    store = VersionedTables(spark, new_run_dir(spark, "status_update_merge"))
    intake.load_shipments(store, _shipments(spark, source_dir))
    intake.apply_events(store, "upsert", read_table(spark, source_dir, "shipment_updates"))
    return store.read("shipments").select(*schemas.SHIPMENT_COLUMNS)


def intake_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the feed lines and status events into a fresh store of the shipments, then
    rebuild and return the regional mart."""
    store = VersionedTables(spark, new_run_dir(spark, "intake_run"))
    lines, _ = _feed(spark, source_dir)
    events = read_table(spark, source_dir, "shipment_updates")
    return intake.run_intake(store, "first run", load_sources(spark, source_dir), lines, events)


# --- mart branch ------------------------------------------------------------


def stg_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging view of the raw shipments (every row and column)."""
    return sinks.materialize(mart.stg_shipments(_shipments(spark, source_dir)), "stg_shipments", "view")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging view of the raw customers."""
    customers = read_table(spark, source_dir, "customers")
    return sinks.materialize(mart.stg_customers(customers), "stg_customers", "view")


def stg_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging view of carriers: id and name."""
    carriers = read_table(spark, source_dir, "carriers")
    return sinks.materialize(mart.stg_carriers(carriers), "stg_carriers", "view")


def stg_warehouses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging view of warehouses: id, name and region."""
    warehouses = read_table(spark, source_dir, "warehouses")
    return sinks.materialize(mart.stg_warehouses(warehouses), "stg_warehouses", "view")


def shipments_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the mart branch's enriched table over the raw rows, with names and
    delay and cancellation flags; return the table."""
    enriched = mart.shipments_enriched(load_sources(spark, source_dir))
    return sinks.materialize(enriched, f"{new_database(spark, 'enriched')}.int_shipments_enriched", "table")


def performance_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the delivery performance per destination region; return the table in region order."""
    performance = mart.regional_mart(load_sources(spark, source_dir))
    table = f"{new_database(spark, 'performance_mart')}.fct_shipment_performance"
    return sinks.materialize(performance, table, "table").orderBy(F.col("destination_region").asc_nulls_last())


def mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all models into a fresh database; return the stored mart."""
    database = new_database(spark, "mart_build")
    models = mart.build_models(spark, load_sources(spark, source_dir), database)
    return models.fct_shipment_performance.orderBy(F.col("destination_region").asc_nulls_last())


def model_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the models into a fresh database, then run the eleven declared data
    tests on the stored tables; one row of failures per test."""
    models = mart.build_models(spark, load_sources(spark, source_dir), new_database(spark, "model_tests"))
    return mart.run_model_tests(mart.published_models(models))


def monthly_regional_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart measures per destination region and month of shipment."""
    return mart.monthly_regional_rollup(load_sources(spark, source_dir))


def carrier_region_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart measures per carrier and destination region."""
    return mart.carrier_region_rollup(load_sources(spark, source_dir))


def warehouse_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart measures per origin warehouse with its name, region and capacity."""
    return mart.warehouse_rollup(load_sources(spark, source_dir))


def branch_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per destination region behind the mart and behind the ETL reports."""
    s = load_sources(spark, source_dir)
    mart_rows = mart.performance_rollup(s, {"destination_region": F.col("destination_region")}).select(
        "destination_region", F.col("total_shipments").alias("mart_rows")
    )
    return analytics.reconcile_region_counts(mart_rows, etl_rollups.processed_rows_by_region(s))


# --- quality ------------------------------------------------------------------


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw shipment rows against processed rows."""
    report = etl_rollups.quality_report(load_sources(spark, source_dir))
    return report.select(
        "source_rows", "processed_rows", (F.col("source_rows") == F.col("processed_rows")).alias("counts_match")
    )


def missing_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed rows whose customer, warehouse or carrier name is missing after the joins."""
    report = etl_rollups.quality_report(load_sources(spark, source_dir))
    return report.select("missing_customers", "missing_warehouses", "missing_carriers")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows, processed rows and missing customer, warehouse and carrier counts."""
    return etl_rollups.quality_report(load_sources(spark, source_dir))


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on the quality report: pass, count_mismatch or missing_references."""
    return quality.quality_gate(quality_report(spark, source_dir))


def not_null_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column of the four source tables."""
    return quality.not_null_failures(load_sources(spark, source_dir).as_dict())


def unique_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated value of a column the source declares unique."""
    return quality.unique_failures(load_sources(spark, source_dir).as_dict())


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of the declared keys, NOT NULL rules and text length limits, per rule."""
    return quality.contract_violations(load_sources(spark, source_dir).as_dict())


def orphan_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows and key values whose customer, warehouse or carrier does not exist."""
    s = load_sources(spark, source_dir)
    return quality.orphan_shipments(s.shipments, s.customers, s.warehouses, s.carriers)


def join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated dimension keys and the extra fact rows they add in the joins."""
    s = load_sources(spark, source_dir)
    return quality.join_fanout(s.shipments, s.customers, s.warehouses, s.carriers)


def status_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows whose status contradicts their dates or is not a known status."""
    return quality.status_date_conflicts(_shipments(spark, source_dir))


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment ids stored more than once and whether their copies disagree."""
    return quality.duplicate_conflicts(_shipments(spark, source_dir))


# --- reports ------------------------------------------------------------------


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four source tables."""
    return reports.table_counts(load_sources(spark, source_dir).as_dict())


def carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total cost and mean delay per carrier over the processed rows."""
    return etl_rollups.carrier_performance(load_sources(spark, source_dir))


def top_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the ten carriers with the highest total shipping cost; return them."""
    top = reports.top_carriers(carrier_performance(spark, source_dir))
    reports.preview(top, 10)
    return top


def regional_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total cost, mean delay and on-time rate per destination region over the processed rows."""
    return etl_rollups.regional_performance(load_sources(spark, source_dir))


def first_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the first twenty regions of the regional report in region order; return them."""
    first = reports.first_regions(regional_performance(spark, source_dir))
    reports.preview(first, 20)
    return first


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty customers with the most shipment rows, to spot hot keys."""
    s = load_sources(spark, source_dir)
    return analytics.top_customers(s.shipments, s.customers)


def carrier_cost_per_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost per kilogram by carrier and service level over valid rows."""
    return analytics.carrier_cost_per_kg(_shipments(spark, source_dir), read_table(spark, source_dir, "carriers"))


def customer_region_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment rows from each customer home region to each destination region."""
    return analytics.customer_region_flows(
        _shipments(spark, source_dir), read_table(spark, source_dir, "customers")
    )


def service_level_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transit time and on-time share per carrier service level."""
    return analytics.service_level_performance(
        _shipments(spark, source_dir), read_table(spark, source_dir, "carriers")
    )


def customer_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: rows, first and last shipment date, mean days between shipments."""
    return analytics.customer_history_summary(_shipments(spark, source_dir))


def daily_shipment_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total cost per shipment day and status."""
    return analytics.daily_shipment_volume(_shipments(spark, source_dir))


def overdue_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments past their expected date without an actual date, as of 2026-06-30."""
    return analytics.overdue_backlog(_shipments(spark, source_dir), dt.date(2026, 6, 30))


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transit days per carrier."""
    return analytics.approx_delivery_quantiles(_shipments(spark, source_dir))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per destination region."""
    return analytics.approx_distinct_customers(_shipments(spark, source_dir))


# --- status events ------------------------------------------------------------


def shipment_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered status timeline of each shipment from its events."""
    return updates.shipment_status_history(read_table(spark, source_dir, "shipment_updates"))


def update_lag_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival lag of status events per source: late count and approximate percentiles."""
    return updates.update_lag_quantiles(read_table(spark, source_dir, "shipment_updates"))


# --- further delivery analyses ------------------------------------------------


def late_deliveries_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share of deliveries per customer home region and destination region."""
    return analytics.late_deliveries_by_route(
        _shipments(spark, source_dir), read_table(spark, source_dir, "customers")
    )


def carrier_daily_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share per carrier and shipment day."""
    return analytics.carrier_daily_on_time(_shipments(spark, source_dir), read_table(spark, source_dir, "carriers"))


def repeated_feed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files whose lines are stored more than once."""
    return feed.repeated_feed_files(read_table(spark, source_dir, "shipment_feed"))


def status_transition_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how fast shipments pass from one status to another."""
    return updates.status_transition_times(read_table(spark, source_dir, "shipment_updates"))


def month_end_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the month-end status reports of January to June 2026 were off."""
    return updates.month_end_restatement(
        read_table(spark, source_dir, "shipment_updates"), _shipments(spark, source_dir)
    )


# --- planning -----------------------------------------------------------------


def warehouse_daily_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open shipments per origin warehouse and day of the first half of 2026."""
    return planning.warehouse_daily_backlog(_shipments(spark, source_dir), read_table(spark, source_dir, "warehouses"))


def customer_churn_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers silent for over three times their own mean gap, as of 2026-06-30."""
    return planning.customer_churn_gap(_shipments(spark, source_dir))


def freight_cost_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments billed far from what their carrier charges for that weight."""
    return planning.freight_cost_audit(_shipments(spark, source_dir))


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of late arrival of every shipment from 2026-06-01 on."""
    return planning.late_delivery_risk(_shipments(spark, source_dir))


def late_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where shipments arrive late clearly more often than usual."""
    return planning.late_hotspots(_shipments(spark, source_dir))

"""The ETL branch: clean, enrich, check, gate, publish.

:func:`clean_shipments` and :func:`process_shipments` are lazy DataFrame
functions. :func:`run_etl` is the job: it writes the processed rows once to
the shared folder (so executor loss cannot change them), computes the quality
report from those rows, gates, and only then publishes the same rows. The
stage is written as the rows leave the customer sequence, with no shuffle; the
publish's clustering shuffle runs only when the gate passes. The fact table is
scanned once to build the processed rows (its row count comes from the file
footers); everything after reads the stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions import delivery
from waybill.operators import cleaning, joins, quality, reports
from waybill.operators.sequence import sequence_within, sequence_within_small
from waybill.session import ensure_checkpoint_dir, stage
from waybill.sources import sinks
from waybill.sources.tables import Sources


def clean_shipments(shipments: DataFrame, order_by: list[Column] | None = None) -> DataFrame:
    """One row per shipment id, then drop rows with missing keys or invalid measures.

    The survivor is chosen before the filters, so an id whose survivor fails
    them is absent even if another of its rows would pass.
    """
    return (
        shipments.transform(lambda df: cleaning.deduplicate(df, ["shipment_id"], order_by))
        .transform(cleaning.normalize_dates)
        .transform(cleaning.require_keys)
        .transform(cleaning.keep_valid_measures)
    )


def with_delivery_metrics(df: DataFrame) -> DataFrame:
    """Add transit days, delay days, on-time flag, cost per kg, year and month."""
    return df.withColumns(delivery.etl_metrics())


CUSTOMER_SEQUENCE = {
    "key": "customer_id",
    "order_by": ["shipment_date", "shipment_id"],
    "number_col": "customer_shipment_number",
    "carry": "shipment_date",
    "carry_col": "previous_shipment_date",
}


def with_customer_sequence(
    df: DataFrame,
    ranges: int | None = None,
) -> DataFrame:
    """Number each customer's rows by shipment date (NULL first), then id, and
    add the previous row's shipment date. A large customer's rows are split over
    many tasks: see :mod:`waybill.operators.sequence`."""
    return sequence_within(df, **CUSTOMER_SEQUENCE, ranges=ranges)


def enrich_clean(
    clean: DataFrame,
    customers: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
) -> DataFrame:
    """Cleaned rows with the dimension attributes and delivery metrics: the
    processed rows before the customer sequence, which adds columns but never
    changes the rows. Reports and quality checks read these."""
    joined = joins.join_dimension(clean, customers, "customer_id", joins.CUSTOMER_ATTRIBUTES)
    joined = joins.join_warehouses(joined, warehouses)
    joined = joins.join_carriers(joined, carriers)
    return joined.transform(with_delivery_metrics)


def process_shipments(
    clean: DataFrame,
    customers: DataFrame,
    warehouses: DataFrame,
    carriers: DataFrame,
    ranges: int | None = None,
) -> DataFrame:
    """Cleaned rows with dimension attributes, delivery metrics and customer history.

    Returns the 26 processed columns. The windows cover every cleaned row of
    every status and date. The cleaned rows are written once; one shuffle of them
    then serves both the join to the customers and their history. Only the rows of
    customers with a large share of all shipments are numbered range by range.
    """
    clean = stage(clean, "clean-shipments")
    frequent = joins.frequent_values(clean, "customer_id")
    large = F.col("customer_id").isin(frequent)

    def attach(rows: DataFrame, buyers: DataFrame) -> DataFrame:
        joined = joins.join_dimension(rows, buyers, "customer_id", joins.CUSTOMER_ATTRIBUTES)
        return joins.join_carriers(joins.join_warehouses(joined, warehouses), carriers)

    usual = attach(clean.where(~large).repartition("customer_id"), customers)
    usual = sequence_within_small(usual, **CUSTOMER_SEQUENCE)
    others = attach(clean.where(large), F.broadcast(customers.where(large)))
    rows = usual.unionByName(with_customer_sequence(others, ranges))
    return with_delivery_metrics(rows).select(*schemas.PROCESSED_COLUMNS)


def processed_rows(sources: Sources) -> DataFrame:
    """The processed rows without the customer-sequence columns (same rows as
    :func:`processed_shipments`, none of its sequence work)."""
    return enrich_clean(
        clean_shipments(sources.shipments), sources.customers, sources.warehouses, sources.carriers
    )


def processed_shipments(sources: Sources, **options) -> DataFrame:
    """The ETL branch's processed table built from the four source tables."""
    return process_shipments(
        clean_shipments(sources.shipments),
        sources.customers,
        sources.warehouses,
        sources.carriers,
        **options,
    )


def store_processed(sources: Sources, **options) -> DataFrame:
    """The processed rows, written once as they come out of the customer sequence (no
    shuffle); the gate reads them and the publish clusters them."""
    return stage(processed_shipments(sources, **options), "processed-shipments")


def publish(processed: DataFrame, output_path: str, sources: Sources | None = None) -> None:
    """Replace the folder at ``output_path`` by the processed rows, partitioned by region, year and month.

    The delivery metrics follow from the other columns, so they are left out of the
    shuffle that clusters the rows and computed again after it. With the ``sources``
    of the rows, so are the texts of warehouses and carriers: a number stands for them.
    """
    metrics = set(delivery.etl_metrics()) - set(schemas.PARTITION_COLUMNS)
    rows, folded = processed.drop(*metrics), {}
    if sources:
        known = {
            "warehouse_id": joins.numbered_attributes(sources.warehouses, "warehouse_id", joins.WAREHOUSE_ATTRIBUTES),
            "carrier_id": joins.numbered_attributes(sources.carriers, "carrier_id", joins.CARRIER_ATTRIBUTES),
        }
        folded = {key: side for key, side in known.items() if side.count() <= joins.FOLDED_ROWS}
    for key, side in folded.items():
        rows = joins.fold_attributes(rows, side, key)
    rows = rows.hint("rebalance", *schemas.PARTITION_COLUMNS)
    for key, side in folded.items():
        rows = joins.unfold_attributes(rows, side, key)
    rows = with_delivery_metrics(rows).select(*schemas.PROCESSED_COLUMNS)
    sinks.write_partitioned(rows, output_path, schemas.PARTITION_COLUMNS, rebalance=False)


@dataclass
class EtlResult:
    """What one ETL run decided and produced."""

    gate: dict
    table_counts: list[dict]
    output_path: str | None = None
    top_carriers: DataFrame | None = None
    first_regions: DataFrame | None = None


def run_etl(
    spark: SparkSession,
    sources: Sources,
    output_path: str,
    raise_on_failure: bool = True,
    show: bool = True,
    processed: DataFrame | None = None,
    **options,
) -> EtlResult:
    """The whole ETL job.

    Counts the four tables, builds and stores the processed rows, shows the
    quality report, gates, and only on ``pass`` overwrites the partitioned
    Parquet folder at ``output_path`` and builds the carrier and regional
    reports from the same checked rows. A failing gate raises
    :class:`~waybill.operators.quality.QualityGateError` (or, with
    ``raise_on_failure=False``, returns without writing) and leaves earlier
    output untouched. ``processed`` takes the rows that :func:`store_processed` stored
    from the same sources, so a repeated run checks them anew without building them again.
    """
    ensure_checkpoint_dir(spark)
    counts = [row.asDict() for row in reports.table_counts(sources.as_dict()).collect()]
    source_rows = next(row["row_count"] for row in counts if row["table_name"] == "shipments")
    if processed is None:
        processed = store_processed(sources, **options)
    report = stage(quality.quality_report(None, processed, source_rows=source_rows), "quality-report")
    if show:
        reports.preview(report, 1)
    gate = quality.quality_gate(report).first().asDict()
    result = EtlResult(gate=gate, table_counts=counts)
    if gate["gate_status"] != quality.GATE_PASS:
        if raise_on_failure:
            quality.enforce(gate)
        return result
    publish(processed, output_path, sources)
    result.output_path = output_path
    # From the staged rows: a partition folder can't tell an empty region from a NULL one.
    result.top_carriers = reports.top_carriers(reports.carrier_performance(processed))
    result.first_regions = reports.first_regions(reports.regional_performance(processed))
    if show:
        reports.preview(result.top_carriers, 10)
        reports.preview(result.first_regions, 20)
    return result


def gate_row_frame(spark: SparkSession, gate: dict) -> DataFrame:
    """The gate verdict as a one-row DataFrame with the quality-gate columns."""
    schema = (
        "gate_status string, source_rows bigint, processed_rows bigint, "
        "missing_customers bigint, missing_warehouses bigint, missing_carriers bigint"
    )
    return spark.createDataFrame(
        [
            (
                gate["gate_status"],
                int(gate["source_rows"]),
                int(gate["processed_rows"]),
                int(gate["missing_customers"]),
                int(gate["missing_warehouses"]),
                int(gate["missing_carriers"]),
            )
        ],
        schema,
    )


def published_partitions(spark: SparkSession, output_path: str) -> DataFrame:
    """Row count per partition of a published folder, read back from storage."""
    published = sinks.read_partitioned(spark, output_path)
    return published.groupBy(*schemas.PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))

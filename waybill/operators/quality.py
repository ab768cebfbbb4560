"""Data-quality operators: reconciliation, missing references, the gate, and
checks of the source tables against their declared contracts.

Every check is a query that counts breaches; nothing is rejected on load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import schemas
from waybill.functions.measures import missing_count

GATE_PASS = "pass"
GATE_COUNT_MISMATCH = "count_mismatch"
GATE_MISSING_REFERENCES = "missing_references"


_NAMES = ("customer_name", "warehouse_name", "carrier_name")


def _tagged(source: DataFrame, processed: DataFrame) -> DataFrame:
    # Both inputs as one relation: a side tag and the three joined names (NULL
    # on the source side), so one aggregate counts both without a join.
    src = source.select(F.lit(False).alias("_processed"), *[F.lit(None).cast("string").alias(c) for c in _NAMES])
    out = processed.select(F.lit(True).alias("_processed"), *_NAMES)
    return src.unionByName(out)


def reconcile_counts(source: DataFrame, processed: DataFrame) -> DataFrame:
    """One row: raw row count, processed row count and whether they match."""
    side = F.col("_processed")
    out = _tagged(source, processed).agg(
        F.count_if(~side).alias("source_rows"), F.count_if(side).alias("processed_rows")
    )
    return out.withColumn("counts_match", F.col("source_rows") == F.col("processed_rows"))


def missing_references(processed: DataFrame) -> DataFrame:
    """Rows whose joined customer, warehouse or carrier name is NULL."""
    return processed.agg(
        missing_count("customer_name").alias("missing_customers"),
        missing_count("warehouse_name").alias("missing_warehouses"),
        missing_count("carrier_name").alias("missing_carriers"),
    )


def quality_report(source: DataFrame | None, processed: DataFrame, source_rows: int | None = None) -> DataFrame:
    """Source rows, processed rows and the three missing-reference counts.

    The processed count and the missing counts share one aggregate, so the
    processed rows are read once. A job that has already counted the source
    passes ``source_rows`` instead of the source, which is then not read again.
    """
    if source_rows is not None:
        stats = processed.agg(
            F.count(F.lit(1)).alias("processed_rows"),
            missing_count("customer_name").alias("missing_customers"),
            missing_count("warehouse_name").alias("missing_warehouses"),
            missing_count("carrier_name").alias("missing_carriers"),
        )
        return stats.select(F.lit(int(source_rows)).cast("long").alias("source_rows"), "*")
    side = F.col("_processed")
    return _tagged(source, processed).agg(
        F.count_if(~side).alias("source_rows"),
        F.count_if(side).alias("processed_rows"),
        F.count_if(side & F.col("customer_name").isNull()).alias("missing_customers"),
        F.count_if(side & F.col("warehouse_name").isNull()).alias("missing_warehouses"),
        F.count_if(side & F.col("carrier_name").isNull()).alias("missing_carriers"),
    )


def gate_status() -> Column:
    """The verdict on a quality report: the count check wins over references."""
    missing = (
        (F.col("missing_customers") > 0)
        | (F.col("missing_warehouses") > 0)
        | (F.col("missing_carriers") > 0)
    )
    return (
        F.when(F.col("source_rows") != F.col("processed_rows"), F.lit(GATE_COUNT_MISMATCH))
        .when(missing, F.lit(GATE_MISSING_REFERENCES))
        .otherwise(F.lit(GATE_PASS))
    )


def quality_gate(report: DataFrame) -> DataFrame:
    """The report row with its verdict in front."""
    return report.select(
        gate_status().alias("gate_status"),
        "source_rows",
        "processed_rows",
        "missing_customers",
        "missing_warehouses",
        "missing_carriers",
    )


class QualityGateError(RuntimeError):
    """Raised when the processed rows fail the quality gate."""

    def __init__(self, status: str, report: dict):
        self.status = status
        self.report = report
        if status == GATE_COUNT_MISMATCH:
            detail = (
                f"source rows {report['source_rows']} != processed rows {report['processed_rows']}"
            )
        else:
            detail = (
                f"missing customers {report['missing_customers']}, warehouses "
                f"{report['missing_warehouses']}, carriers {report['missing_carriers']}"
            )
        super().__init__(f"quality gate failed: {status}: {detail}")


def enforce(gate_row: dict) -> None:
    """Raise :class:`QualityGateError` unless the verdict is ``pass``."""
    if gate_row["gate_status"] != GATE_PASS:
        raise QualityGateError(gate_row["gate_status"], gate_row)


# ---------------------------------------------------------------------------
# Checks of the stored tables against their declared contracts.


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL: the failing rows of a not-null test."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` held by more than one row, with
    its number of rows: the failing rows of a unique test."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: NULL rows, total rows, declared NOT NULL.

    One aggregate per table computes every column's NULL count in one pass.
    """
    parts = []
    for name, df in tables.items():
        declared = set(schemas.CONTRACTS[name].not_null)
        stats = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
        )
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_null_{i}").alias("null_rows"),
                        F.lit(c in declared).alias("declared_not_null"),
                    )
                    for i, c in enumerate(df.columns)
                ]
            )
        ).alias("_col")
        parts.append(
            stats.select(F.col("_total"), stack).select(
                F.lit(name).alias("table_name"),
                F.col("_col.column_name").alias("column_name"),
                F.col("_col.null_rows").alias("null_rows"),
                F.col("_total").alias("total_rows"),
                F.col("_col.declared_not_null").alias("declared_not_null"),
            )
        )
    return _union(parts)


def unique_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL value of a declared-unique column held by more than one row."""
    parts = []
    for name, df in tables.items():
        for column in schemas.CONTRACTS[name].unique:
            repeated = repeated_values(df, column)
            parts.append(
                repeated.select(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("value"),
                    "occurrences",
                )
            )
    return _union(parts)


def contract_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule with its number of breaching rows, zeros included.

    ``not_null`` and ``max_length`` (code points) come from one aggregate per
    table; ``unique`` counts every row whose value is repeated, from one
    aggregate per key column.
    """
    parts = []
    for name, df in tables.items():
        contract = schemas.CONTRACTS[name]
        checks: list[tuple[str, str, int | None, Column]] = []
        for c in df.columns:
            if c in contract.not_null:
                checks.append((c, "not_null", None, F.count_if(F.col(c).isNull())))
            if c in contract.max_length:
                limit = contract.max_length[c]
                checks.append((c, "max_length", limit, F.count_if(F.char_length(F.col(c)) > limit)))
        stats = df.agg(*[expr.alias(f"_v{i}") for i, (_, _, _, expr) in enumerate(checks)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.lit(limit).cast("int").alias("limit"),
                        F.col(f"_v{i}").cast("long").alias("violations"),
                    )
                    for i, (c, rule, limit, _) in enumerate(checks)
                ]
            )
        ).alias("_r")
        parts.append(
            stats.select(rows).select(F.lit(name).alias("table_name"), "_r.*")
        )
        for c in contract.unique:
            repeated = (
                df.where(F.col(c).isNotNull())
                .groupBy(c)
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
            )
            parts.append(
                repeated.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.lit("unique").alias("rule"),
                    F.lit(None).cast("int").alias("limit"),
                    "violations",
                )
            )
    return _union(parts)


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent key: rows and distinct values.

    The child is first reduced to one row per key with its row count (partial
    aggregation, so a hot key costs one row), then anti-joined to the parent's
    distinct keys.
    """
    parent_key = parent_key or key
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    missing = per_key.join(parents, on=key, how="left_anti")
    return missing.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )


def orphan_shipments(shipments: DataFrame, customers: DataFrame, warehouses: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per foreign key of shipments with its orphan rows and values."""
    parts = [
        orphans(shipments, customers, "customer_id").select(F.lit("customer_id").alias("fk_column"), "*"),
        orphans(shipments, warehouses, "warehouse_id").select(F.lit("warehouse_id").alias("fk_column"), "*"),
        orphans(shipments, carriers, "carrier_id").select(F.lit("carrier_id").alias("fk_column"), "*"),
    ]
    return _union(parts)


def fanout(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Repeated non-NULL keys of ``dim`` and the fact rows a left join adds.

    Both sides are pre-aggregated per key before the join, so the join moves
    one row per key, never the fact rows.
    """
    dim_counts = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    repeated = dim_counts.where(F.col("_k") > 1)
    fact_counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    added = fact_counts.join(repeated, on=key, how="inner")
    parts = repeated.select(F.lit(1).cast("long").alias("_keys"), F.lit(0).cast("long").alias("_extra")).unionByName(
        added.select(F.lit(0).cast("long").alias("_keys"), (F.col("_rows") * (F.col("_k") - 1)).alias("_extra"))
    )
    return parts.agg(
        F.coalesce(F.sum("_keys"), F.lit(0)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum("_extra"), F.lit(0)).cast("long").alias("extra_rows"),
    )


def join_fanout(shipments: DataFrame, customers: DataFrame, warehouses: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per dimension: repeated keys and the extra fact rows they cause."""
    parts = [
        fanout(shipments, customers, "customer_id").select(F.lit("customers").alias("dimension"), "*"),
        fanout(shipments, warehouses, "warehouse_id").select(F.lit("warehouses").alias("dimension"), "*"),
        fanout(shipments, carriers, "carrier_id").select(F.lit("carriers").alias("dimension"), "*"),
    ]
    return _union(parts)


def status_date_conflicts(shipments: DataFrame) -> DataFrame:
    """One row per shipment row and conflict between its status and its dates."""
    status = F.col("status")
    actual = F.col("actual_delivery_date")
    known = status.isin(*schemas.KNOWN_STATUSES)
    conflicts = F.array(
        F.when(status.isin("Delivered", "Delayed") & actual.isNull(), F.lit("delivered_without_date")),
        F.when(status.isin("In Transit", "Cancelled") & actual.isNotNull(), F.lit("undelivered_with_date")),
        F.when(actual < F.col("shipment_date"), F.lit("arrived_before_shipped")),
        F.when(status.isNull() | ~known, F.lit("unknown_status")),
    )
    return shipments.select(
        "shipment_id",
        F.explode(F.filter(conflicts, lambda c: c.isNotNull())).alias("conflict"),
        "status",
        "shipment_date",
        "expected_delivery_date",
        "actual_delivery_date",
    )


def duplicate_conflicts(shipments: DataFrame) -> DataFrame:
    """Shipment ids stored more than once, with their copies and distinct versions.

    Two aggregates (per distinct row, then per id) instead of a distinct count,
    so both steps combine map-side.
    """
    cols = shipments.columns
    versions = (
        shipments.where(F.col("shipment_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_id = versions.groupBy("shipment_id").agg(
        F.sum("_copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_id.where(F.col("copies") > 1).withColumn("conflicting", F.col("versions") > 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""Reference SQL (DuckDB dialect) of the source-table checks and the analysis
queries over raw shipments; each constant states what the query of the same
name returns, over views named after the source tables."""

from waybill import schemas
from waybill.functions.measures import rounded_ratio_sql


def _not_null_rows() -> str:
    parts = []
    for table, schema in ((t, schemas.SCHEMAS[t]) for t in schemas.SOURCE_TABLES):
        declared = set(schemas.CONTRACTS[table].not_null)
        for column in schema.fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) AS total_rows, "
                f"{'true' if column in declared else 'false'} AS declared_not_null FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


NOT_NULL_FAILURES_SQL = _not_null_rows()


def _unique_rows() -> str:
    parts = []
    for table in schemas.SOURCE_TABLES:
        for column in schemas.CONTRACTS[table].unique:
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
                f"count(*) AS occurrences FROM {table} WHERE {column} IS NOT NULL "
                f"GROUP BY {column} HAVING count(*) > 1"
            )
    return "\nUNION ALL ".join(parts)


UNIQUE_FAILURES_SQL = _unique_rows()


def _violation_rows() -> str:
    parts = []
    for table in schemas.SOURCE_TABLES:
        contract = schemas.CONTRACTS[table]
        for column in schemas.SCHEMAS[table].fieldNames():
            if column in contract.not_null:
                parts.append(
                    f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS rule, "
                    f"CAST(NULL AS INTEGER) AS \"limit\", count(*) FILTER (WHERE {column} IS NULL) AS violations "
                    f"FROM {table}"
                )
            if column in contract.max_length:
                limit = contract.max_length[column]
                parts.append(
                    f"SELECT '{table}', '{column}', 'max_length', {limit}, "
                    f"count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}"
                )
        for column in contract.unique:
            parts.append(
                f"SELECT '{table}', '{column}', 'unique', NULL, coalesce(sum(n), 0) FROM "
                f"(SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} "
                f"HAVING count(*) > 1)"
            )
    body = "\nUNION ALL ".join(parts)
    return (
        "SELECT table_name, column_name, rule, CAST(\"limit\" AS INTEGER) AS \"limit\", "
        f"CAST(violations AS BIGINT) AS violations FROM ({body})"
    )


CONTRACT_VIOLATIONS_SQL = _violation_rows()


def _orphans(column: str, parent: str) -> str:
    return (
        f"SELECT '{column}' AS fk_column, count(*) AS orphan_rows, count(DISTINCT s.{column}) AS orphan_values "
        f"FROM shipments s WHERE s.{column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{column} = s.{column})"
    )


ORPHAN_SHIPMENTS_SQL = "\nUNION ALL ".join(
    [_orphans("customer_id", "customers"), _orphans("warehouse_id", "warehouses"), _orphans("carrier_id", "carriers")]
)


def _fanout(dimension: str, key: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension,
       (SELECT count(*) FROM (SELECT {key} FROM {dimension} WHERE {key} IS NOT NULL
                              GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys,
       CAST(coalesce((SELECT sum(k - 1) FROM shipments s JOIN
                 (SELECT {key}, count(*) AS k FROM {dimension} WHERE {key} IS NOT NULL
                  GROUP BY {key} HAVING count(*) > 1) d ON s.{key} = d.{key}), 0) AS BIGINT) AS extra_rows"""


JOIN_FANOUT_SQL = "\nUNION ALL ".join(
    [_fanout("customers", "customer_id"), _fanout("warehouses", "warehouse_id"), _fanout("carriers", "carrier_id")]
)

STATUS_DATE_CONFLICTS_SQL = """
SELECT shipment_id, conflict, status, shipment_date, expected_delivery_date, actual_delivery_date FROM (
  SELECT *, 'delivered_without_date' AS conflict FROM shipments
    WHERE status IN ('Delivered', 'Delayed') AND actual_delivery_date IS NULL
  UNION ALL SELECT *, 'undelivered_with_date' FROM shipments
    WHERE status IN ('In Transit', 'Cancelled') AND actual_delivery_date IS NOT NULL
  UNION ALL SELECT *, 'arrived_before_shipped' FROM shipments WHERE actual_delivery_date < shipment_date
  UNION ALL SELECT *, 'unknown_status' FROM shipments
    WHERE status IS NULL OR status NOT IN ('Delivered', 'In Transit', 'Delayed', 'Cancelled')
)
"""

DUPLICATE_CONFLICTS_SQL = """
SELECT shipment_id, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM (SELECT shipment_id, count(*) AS copies FROM shipments WHERE shipment_id IS NOT NULL
      GROUP BY ALL_COLUMNS)
GROUP BY shipment_id HAVING sum(copies) > 1
""".replace(
    "ALL_COLUMNS",
    "shipment_id, customer_id, warehouse_id, carrier_id, shipment_date, expected_delivery_date, "
    "actual_delivery_date, status, package_weight_kg, shipping_cost, destination_region",
)

TOP_CUSTOMERS_SQL = """
WITH per AS (SELECT customer_id, count(*) AS shipments FROM shipments WHERE customer_id IS NOT NULL
             GROUP BY customer_id),
total AS (SELECT count(*) AS n FROM shipments WHERE customer_id IS NOT NULL),
names AS (SELECT customer_id, CASE WHEN min(customer_name) = max(customer_name) THEN min(customer_name) END AS name
          FROM customers GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY p.shipments DESC, p.customer_id) AS INTEGER) AS rank,
       p.customer_id, n.name AS customer_name, p.shipments,
       CAST(p.shipments AS DOUBLE) / CAST(t.n AS DOUBLE) AS share
FROM per p CROSS JOIN total t LEFT JOIN names n ON p.customer_id = n.customer_id
QUALIFY rank <= 20
"""

CARRIER_COST_PER_KG_SQL = f"""
WITH g AS (
  SELECT k.carrier_id, k.carrier_name, k.service_level, count(*) AS rows,
         CAST(sum(s.package_weight_kg) AS DECIMAL(20,2)) AS total_weight_kg,
         CAST(sum(s.shipping_cost) AS DECIMAL(22,2)) AS total_shipping_cost
  FROM shipments s LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
  WHERE s.package_weight_kg > 0 AND s.shipping_cost >= 0
  GROUP BY k.carrier_id, k.carrier_name, k.service_level)
SELECT *, {rounded_ratio_sql("total_shipping_cost * 100", "total_weight_kg * 100", 4, precision=20)} AS cost_per_kg
FROM g
"""

CUSTOMER_REGION_FLOWS_SQL = """
SELECT c.region AS customer_region, s.destination_region, count(*) AS shipments
FROM shipments s LEFT JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.region, s.destination_region
"""

DAILY_SHIPMENT_VOLUME_SQL = """
SELECT shipment_date, status, count(*) AS shipments, CAST(sum(shipping_cost) AS DECIMAL(22,2)) AS total_shipping_cost
FROM shipments GROUP BY shipment_date, status
"""

OVERDUE_BACKLOG_SQL = """
SELECT shipment_id, customer_id, carrier_id, status, expected_delivery_date,
       CAST(DATE '2026-06-30' - expected_delivery_date AS INTEGER) AS days_overdue
FROM (SELECT DISTINCT * FROM shipments)
WHERE actual_delivery_date IS NULL AND expected_delivery_date IS NOT NULL
  AND expected_delivery_date < DATE '2026-06-30' AND status IS DISTINCT FROM 'Cancelled'
"""

SERVICE_LEVEL_PERFORMANCE_SQL = """
SELECT k.service_level, count(*) AS shipments, count(s.actual_delivery_date) AS delivered_rows,
       avg(CASE WHEN s.shipment_date IS NOT NULL AND s.actual_delivery_date IS NOT NULL
                THEN s.actual_delivery_date - s.shipment_date END) AS avg_delivery_days,
       CASE WHEN count(s.actual_delivery_date) > 0 THEN
         CAST(count(*) FILTER (WHERE s.actual_delivery_date IS NOT NULL AND s.expected_delivery_date IS NOT NULL
                               AND s.expected_delivery_date >= s.actual_delivery_date) AS DOUBLE)
         / CAST(count(s.actual_delivery_date) AS DOUBLE) END AS on_time_rate
FROM shipments s LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
GROUP BY k.service_level
"""

CUSTOMER_HISTORY_SUMMARY_SQL = """
WITH seq AS (
  SELECT customer_id, shipment_date,
         lag(shipment_date) OVER (PARTITION BY customer_id
                                  ORDER BY shipment_date NULLS FIRST, shipment_id NULLS FIRST) AS prev
  FROM shipments WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS shipments, min(shipment_date) AS first_shipment_date,
       max(shipment_date) AS last_shipment_date,
       avg(CASE WHEN shipment_date IS NOT NULL AND prev IS NOT NULL THEN shipment_date - prev END) AS avg_gap_days
FROM seq GROUP BY customer_id
"""

LATE_DELIVERIES_BY_ROUTE_SQL = """
SELECT c.region AS customer_region, s.destination_region,
       count(s.actual_delivery_date) AS delivered_rows,
       count(*) FILTER (WHERE s.actual_delivery_date > s.expected_delivery_date) AS late_rows,
       CASE WHEN count(s.actual_delivery_date) > 0 THEN
         CAST(count(*) FILTER (WHERE s.actual_delivery_date > s.expected_delivery_date) AS DOUBLE)
         / CAST(count(s.actual_delivery_date) AS DOUBLE) END AS late_share
FROM shipments s LEFT JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.region, s.destination_region
"""

CARRIER_DAILY_ON_TIME_SQL = """
SELECT k.carrier_id, k.carrier_name, s.shipment_date, count(*) AS shipments,
       count(s.actual_delivery_date) AS delivered_rows,
       count(*) FILTER (WHERE s.actual_delivery_date <= s.expected_delivery_date) AS on_time_rows,
       CASE WHEN count(s.actual_delivery_date) > 0 THEN
         CAST(count(*) FILTER (WHERE s.actual_delivery_date <= s.expected_delivery_date) AS DOUBLE)
         / CAST(count(s.actual_delivery_date) AS DOUBLE) END AS on_time_rate
FROM shipments s LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
GROUP BY k.carrier_id, k.carrier_name, s.shipment_date
"""

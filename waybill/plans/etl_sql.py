"""Reference SQL (DuckDB dialect) of the ETL branch's queries.

Each constant states, over views named after the source tables, what the
query of the same name returns. The survivor of a repeated shipment id is the
least of its rows comparing the other columns left to right, NULL first: the
choice :func:`waybill.operators.cleaning.deduplicate` makes by default.
"""

from waybill.functions.measures import rounded_ratio_sql

SHIPMENT_FIELDS = (
    "shipment_id, customer_id, warehouse_id, carrier_id, shipment_date, expected_delivery_date, "
    "actual_delivery_date, status, package_weight_kg, shipping_cost, destination_region"
)

_SURVIVOR_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in SHIPMENT_FIELDS.split(", ")[1:]
)

RANGED_SHIPMENT_SCAN_SQL = f"SELECT {SHIPMENT_FIELDS} FROM shipments"

DEDUP_SHIPMENTS_SQL = f"""
SELECT {SHIPMENT_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY {_SURVIVOR_ORDER}) AS survivor
  FROM shipments
) WHERE survivor = 1
"""

REQUIRED_KEYS_FILTER_SQL = f"""
SELECT {SHIPMENT_FIELDS} FROM shipments
WHERE shipment_id IS NOT NULL AND customer_id IS NOT NULL AND warehouse_id IS NOT NULL
"""

VALID_MEASURES_FILTER_SQL = f"""
SELECT {SHIPMENT_FIELDS} FROM shipments WHERE package_weight_kg > 0 AND shipping_cost >= 0
"""

CLEAN_SHIPMENTS_SQL = f"""
SELECT * FROM ({DEDUP_SHIPMENTS_SQL})
WHERE shipment_id IS NOT NULL AND customer_id IS NOT NULL AND warehouse_id IS NOT NULL
  AND package_weight_kg > 0 AND shipping_cost >= 0
"""

STAR_JOIN_SQL = f"""
SELECT s.shipment_id, s.customer_id, s.warehouse_id, s.carrier_id, s.shipment_date, s.expected_delivery_date,
       s.actual_delivery_date, s.status, s.package_weight_kg, s.shipping_cost, s.destination_region,
       c.customer_name, c.region AS customer_region, w.warehouse_name, w.region AS warehouse_region,
       w.capacity, k.carrier_name, k.service_level
FROM shipments s
LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id
LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
"""

_COST_PER_KG = rounded_ratio_sql("shipping_cost * 100", "package_weight_kg * 100", 13, precision=25)

_METRICS = f"""
CAST(actual_delivery_date - shipment_date AS INTEGER) AS delivery_days,
CAST(actual_delivery_date - expected_delivery_date AS INTEGER) AS delay_days,
CASE WHEN actual_delivery_date IS NULL THEN NULL
     WHEN actual_delivery_date <= expected_delivery_date THEN 1 ELSE 0 END AS on_time_flag,
CASE WHEN package_weight_kg > 0 THEN {_COST_PER_KG} END AS shipping_cost_per_kg,
CAST(year(shipment_date) AS INTEGER) AS shipment_year,
CAST(month(shipment_date) AS INTEGER) AS shipment_month"""

DELIVERY_METRICS_SQL = f"SELECT shipment_id, {_METRICS} FROM shipments"

_CUSTOMER_ORDER = "PARTITION BY customer_id ORDER BY shipment_date NULLS FIRST, shipment_id NULLS FIRST"

CUSTOMER_SEQUENCE_SQL = f"""
SELECT customer_id, shipment_id, shipment_date,
       CAST(row_number() OVER ({_CUSTOMER_ORDER}) AS INTEGER) AS customer_shipment_number,
       lag(shipment_date) OVER ({_CUSTOMER_ORDER}) AS previous_shipment_date
FROM shipments WHERE customer_id IS NOT NULL
"""

PROCESSED_SHIPMENTS_SQL = f"""
WITH clean AS ({CLEAN_SHIPMENTS_SQL}),
joined AS (
  SELECT s.carrier_id, s.warehouse_id, s.customer_id, s.shipment_id, s.shipment_date, s.expected_delivery_date,
         s.actual_delivery_date, s.status, s.package_weight_kg, s.shipping_cost, s.destination_region,
         c.customer_name, c.region AS customer_region, w.warehouse_name, w.region AS warehouse_region,
         w.capacity, k.carrier_name, k.service_level
  FROM clean s
  LEFT JOIN customers c ON s.customer_id = c.customer_id
  LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id
  LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
)
SELECT *, {_METRICS},
       CAST(row_number() OVER ({_CUSTOMER_ORDER}) AS INTEGER) AS customer_shipment_number,
       lag(shipment_date) OVER ({_CUSTOMER_ORDER}) AS previous_shipment_date
FROM joined
"""

PARTITIONED_OUTPUT_SQL = f"""
SELECT nullif(destination_region, '') AS destination_region, shipment_year, shipment_month,
       count(*) AS rows
FROM ({PROCESSED_SHIPMENTS_SQL})
GROUP BY 1, 2, 3
"""

CARRIER_PERFORMANCE_SQL = f"""
SELECT carrier_name, CAST(sum(shipping_cost) AS DECIMAL(22,2)) AS total_shipping_cost,
       avg(delay_days) AS avg_delay_days
FROM ({PROCESSED_SHIPMENTS_SQL})
GROUP BY carrier_name
"""

TOP_CARRIERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_shipping_cost DESC NULLS LAST, carrier_name ASC NULLS LAST)
            AS INTEGER) AS rank,
       carrier_name, total_shipping_cost, avg_delay_days
FROM ({CARRIER_PERFORMANCE_SQL})
QUALIFY rank <= 10
"""

REGIONAL_PERFORMANCE_SQL = f"""
SELECT destination_region, CAST(sum(shipping_cost) AS DECIMAL(22,2)) AS shipping_cost,
       avg(delay_days) AS avg_delay_days, avg(on_time_flag) AS on_time_rate
FROM ({PROCESSED_SHIPMENTS_SQL})
GROUP BY destination_region
"""

FIRST_REGIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY destination_region ASC NULLS FIRST) AS INTEGER) AS position,
       destination_region, shipping_cost, avg_delay_days, on_time_rate
FROM ({REGIONAL_PERFORMANCE_SQL})
QUALIFY position <= 20
"""

QUALITY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM shipments) AS source_rows,
       count(*) AS processed_rows,
       count(*) FILTER (WHERE customer_name IS NULL) AS missing_customers,
       count(*) FILTER (WHERE warehouse_name IS NULL) AS missing_warehouses,
       count(*) FILTER (WHERE carrier_name IS NULL) AS missing_carriers
FROM ({PROCESSED_SHIPMENTS_SQL})
"""

RECONCILE_COUNTS_SQL = f"""
SELECT source_rows, processed_rows, source_rows = processed_rows AS counts_match FROM ({QUALITY_REPORT_SQL})
"""

MISSING_REFERENCES_SQL = f"""
SELECT missing_customers, missing_warehouses, missing_carriers FROM ({QUALITY_REPORT_SQL})
"""

QUALITY_GATE_SQL = f"""
SELECT CASE WHEN source_rows <> processed_rows THEN 'count_mismatch'
            WHEN missing_customers > 0 OR missing_warehouses > 0 OR missing_carriers > 0
              THEN 'missing_references'
            ELSE 'pass' END AS gate_status,
       source_rows, processed_rows, missing_customers, missing_warehouses, missing_carriers
FROM ({QUALITY_REPORT_SQL})
"""

TABLE_COUNTS_SQL = """
SELECT 'shipments' AS table_name, count(*) AS row_count FROM shipments
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'carriers', count(*) FROM carriers
"""

ETL_RUN_SQL = QUALITY_GATE_SQL

SOURCE_LOAD_SQL = TABLE_COUNTS_SQL

QUARANTINE_RUN_SQL = """
WITH stored AS (SELECT *, count(*) AS copies FROM shipments GROUP BY ALL),
judged AS (
  SELECT *, CASE
    WHEN shipment_id IS NULL OR customer_id IS NULL OR warehouse_id IS NULL THEN 'missing_key'
    WHEN (package_weight_kg > 0 AND shipping_cost >= 0) IS NOT TRUE THEN 'invalid_measure'
    WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
      OR NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = s.warehouse_id)
      OR NOT EXISTS (SELECT 1 FROM carriers k WHERE k.carrier_id = s.carrier_id) THEN 'missing_reference'
  END AS own_reason FROM stored s
)
SELECT * EXCLUDE (own_reason), coalesce(own_reason, CASE
  WHEN count(*) FILTER (WHERE own_reason IS NULL) OVER (PARTITION BY shipment_id) > 1 THEN 'conflicting_versions'
END) AS reason FROM judged
"""

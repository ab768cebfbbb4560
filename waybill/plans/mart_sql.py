"""Reference SQL (DuckDB dialect) of the mart branch's queries.

Each constant states, over views named after the source tables, what the
query of the same name returns; the tests compare the Spark jobs with them.
"""

from waybill.functions.measures import PERFORMANCE_MEASURES_SQL

STG_SHIPMENTS_SQL = """
SELECT shipment_id, customer_id, warehouse_id, carrier_id, shipment_date, expected_delivery_date,
       actual_delivery_date, status, package_weight_kg, shipping_cost, destination_region
FROM shipments
"""

STG_CUSTOMERS_SQL = "SELECT customer_id, customer_name, email, city, region, created_at FROM customers"

STG_CARRIERS_SQL = "SELECT carrier_id, carrier_name FROM carriers"

STG_WAREHOUSES_SQL = "SELECT warehouse_id, warehouse_name, region FROM warehouses"

SHIPMENTS_ENRICHED_SQL = """
SELECT s.shipment_id, s.customer_id, c.customer_name, c.city AS customer_city, c.region AS customer_region,
       s.warehouse_id, w.warehouse_name, w.region AS warehouse_region, s.carrier_id, k.carrier_name,
       s.shipment_date, s.expected_delivery_date, s.actual_delivery_date, s.status,
       s.package_weight_kg, s.shipping_cost, s.destination_region,
       CAST(s.actual_delivery_date - s.expected_delivery_date AS INTEGER) AS delivery_delay_days,
       CASE WHEN s.actual_delivery_date > s.expected_delivery_date THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN s.status = 'Cancelled' THEN 1 ELSE 0 END AS is_cancelled
FROM shipments s
LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id
LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
"""

PERFORMANCE_MART_SQL = f"""
WITH enriched AS ({SHIPMENTS_ENRICHED_SQL})
SELECT destination_region, {PERFORMANCE_MEASURES_SQL}
FROM enriched
GROUP BY destination_region
ORDER BY destination_region NULLS LAST
"""

MONTHLY_REGIONAL_TREND_SQL = f"""
WITH enriched AS ({SHIPMENTS_ENRICHED_SQL})
SELECT destination_region, CAST(year(shipment_date) AS INTEGER) AS shipment_year,
       CAST(month(shipment_date) AS INTEGER) AS shipment_month, {PERFORMANCE_MEASURES_SQL}
FROM enriched
GROUP BY destination_region, year(shipment_date), month(shipment_date)
"""

CARRIER_REGION_PERFORMANCE_SQL = f"""
WITH enriched AS ({SHIPMENTS_ENRICHED_SQL})
SELECT carrier_id, carrier_name, destination_region, {PERFORMANCE_MEASURES_SQL}
FROM enriched
GROUP BY carrier_id, carrier_name, destination_region
"""

WAREHOUSE_PERFORMANCE_SQL = f"""
WITH enriched AS ({SHIPMENTS_ENRICHED_SQL}),
per AS (SELECT warehouse_id, {PERFORMANCE_MEASURES_SQL} FROM enriched GROUP BY warehouse_id)
SELECT p.warehouse_id, w.warehouse_name, w.region AS warehouse_region, w.capacity,
       p.total_shipments, p.delivered_shipments, p.delayed_shipments, p.cancelled_shipments,
       p.avg_shipping_cost, p.total_shipping_cost, p.avg_delivery_delay_days, p.delay_rate_pct,
       CAST(p.total_shipments AS DOUBLE) / CAST(w.capacity AS DOUBLE) AS shipments_per_capacity
FROM per p LEFT JOIN warehouses w ON p.warehouse_id = w.warehouse_id
"""

MODEL_TESTS_SQL = f"""
WITH enriched AS ({SHIPMENTS_ENRICHED_SQL}),
mart AS (SELECT destination_region, count(*) AS n FROM enriched GROUP BY destination_region),
tests AS (
  SELECT 'stg_shipments' AS model, 'shipment_id' AS column_name, 'not_null' AS test,
         (SELECT count(*) FROM shipments WHERE shipment_id IS NULL) AS failures
  UNION ALL SELECT 'stg_shipments', 'shipment_id', 'unique',
         (SELECT count(*) FROM (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL
                                GROUP BY shipment_id HAVING count(*) > 1))
  UNION ALL SELECT 'stg_shipments', 'customer_id', 'not_null',
         (SELECT count(*) FROM shipments WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null',
         (SELECT count(*) FROM customers WHERE customer_id IS NULL)
  UNION ALL SELECT 'stg_customers', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'int_shipments_enriched', 'shipment_id', 'not_null',
         (SELECT count(*) FROM enriched WHERE shipment_id IS NULL)
  UNION ALL SELECT 'int_shipments_enriched', 'shipment_id', 'unique',
         (SELECT count(*) FROM (SELECT shipment_id FROM enriched WHERE shipment_id IS NOT NULL
                                GROUP BY shipment_id HAVING count(*) > 1))
  UNION ALL SELECT 'int_shipments_enriched', 'is_delayed', 'not_null',
         (SELECT count(*) FROM enriched WHERE is_delayed IS NULL)
  UNION ALL SELECT 'int_shipments_enriched', 'is_cancelled', 'not_null',
         (SELECT count(*) FROM enriched WHERE is_cancelled IS NULL)
  UNION ALL SELECT 'fct_shipment_performance', 'destination_region', 'not_null',
         (SELECT count(*) FROM mart WHERE destination_region IS NULL)
  UNION ALL SELECT 'fct_shipment_performance', 'destination_region', 'unique',
         (SELECT count(*) FROM (SELECT destination_region FROM mart WHERE destination_region IS NOT NULL
                                GROUP BY destination_region HAVING count(*) > 1))
)
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM tests
"""

MART_BUILD_SQL = PERFORMANCE_MART_SQL

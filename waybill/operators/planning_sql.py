"""Reference SQL (DuckDB dialect) of the planning queries; each constant states
what the query of the same name returns."""

WAREHOUSE_DAILY_BACKLOG_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
places AS (SELECT warehouse_id, capacity FROM warehouses UNION ALL SELECT NULL, NULL),
stored AS (
  SELECT w.warehouse_id, s.shipment_date, s.actual_delivery_date
  FROM (SELECT DISTINCT * FROM shipments) s LEFT JOIN warehouses w ON s.warehouse_id = w.warehouse_id
  WHERE s.status IS DISTINCT FROM 'Cancelled'
),
open_rows AS (
  SELECT d.day, s.warehouse_id, count(*) AS n FROM days d
  JOIN stored s ON s.shipment_date <= d.day AND (s.actual_delivery_date IS NULL OR s.actual_delivery_date > d.day)
  GROUP BY ALL
)
SELECT p.warehouse_id, d.day, coalesce(o.n, 0) AS open_shipments, p.capacity,
       CASE WHEN p.capacity <> 0 THEN coalesce(o.n, 0) / CAST(p.capacity AS DOUBLE) END AS capacity_used
FROM days d CROSS JOIN places p
LEFT JOIN open_rows o ON o.day = d.day AND o.warehouse_id IS NOT DISTINCT FROM p.warehouse_id
"""

CUSTOMER_CHURN_GAP_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, shipment_date FROM shipments
  WHERE customer_id IS NOT NULL AND shipment_date <= DATE '2026-06-30'
),
gaps AS (
  SELECT *, shipment_date - lag(shipment_date) OVER (PARTITION BY customer_id ORDER BY shipment_date) AS gap FROM days
)
SELECT customer_id, count(*) AS shipping_days, max(shipment_date) AS last_shipment_date, avg(gap) AS mean_gap_days,
       DATE '2026-06-30' - max(shipment_date) AS days_since_last,
       (DATE '2026-06-30' - max(shipment_date)) / avg(gap) AS gap_ratio
FROM gaps GROUP BY customer_id
HAVING count(gap) > 0 AND (DATE '2026-06-30' - max(shipment_date)) * count(gap) > 3 * sum(gap)
"""

FREIGHT_COST_AUDIT_SQL = """
WITH priced AS (
  SELECT *, floor(package_weight_kg) AS kg, CAST(shipping_cost AS DOUBLE) * 100 AS cents
  FROM (SELECT DISTINCT * FROM shipments)
  WHERE carrier_id IS NOT NULL AND package_weight_kg > 0 AND shipping_cost IS NOT NULL
),
typical AS (SELECT *, median(round(cents)) OVER (PARTITION BY carrier_id, kg) AS mid FROM priced),
judged AS (SELECT *, median(abs(round(cents) - mid)) OVER (PARTITION BY carrier_id, kg) AS dev FROM typical)
SELECT shipment_id, carrier_id, package_weight_kg, shipping_cost, CAST(mid / 100 AS DECIMAL(16,4)) AS typical_cost,
       CAST(dev / 100 AS DECIMAL(16,4)) AS spread, CAST((round(cents) - mid) / 100 AS DECIMAL(16,4)) AS difference
FROM judged WHERE abs(round(cents) - mid) > 4 * dev
"""

LATE_HOTSPOTS_SQL = """
WITH judged AS (
  SELECT carrier_id, warehouse_id, destination_region, CAST(isodow(shipment_date) AS INTEGER) AS weekday,
         CAST(actual_delivery_date > expected_delivery_date AS INTEGER) AS late
  FROM (SELECT DISTINCT * FROM shipments)
  WHERE actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL
),
usual AS (SELECT sum(late) / CAST(count(*) AS DOUBLE) AS p FROM judged),
sums AS (
  SELECT concat_ws(',', CASE WHEN grouping(carrier_id) = 0 THEN 'carrier_id' END,
                   CASE WHEN grouping(warehouse_id) = 0 THEN 'warehouse_id' END,
                   CASE WHEN grouping(destination_region) = 0 THEN 'destination_region' END,
                   CASE WHEN grouping(weekday) = 0 THEN 'weekday' END) AS grouped_by,
         carrier_id, warehouse_id, destination_region, weekday, count(*) AS shipments, sum(late) AS late_shipments
  FROM judged GROUP BY CUBE (carrier_id, warehouse_id, destination_region, weekday)
)
SELECT grouped_by, carrier_id, warehouse_id, destination_region, weekday, shipments,
       CAST(late_shipments AS BIGINT) AS late_shipments, late_shipments / CAST(shipments AS DOUBLE) AS late_share,
       p AS usual_share
FROM sums, usual
WHERE grouped_by <> '' AND shipments >= 30 AND late_shipments - shipments * p > 3 * sqrt(shipments * p * (1 - p))
"""

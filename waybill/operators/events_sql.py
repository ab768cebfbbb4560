"""Reference SQL (DuckDB dialect) of the status-event queries; each constant
states what the query of the same name returns."""

_DISTINCT_EVENTS = "SELECT DISTINCT ON (update_id) * FROM shipment_updates"

_LATEST = """
SELECT shipment_id, status, actual_delivery_date, event_time, update_id, events FROM (
  SELECT *, count(*) OVER (PARTITION BY shipment_id) AS events,
         row_number() OVER (PARTITION BY shipment_id ORDER BY event_time DESC, update_id DESC) AS pick
  FROM (SELECT DISTINCT ON (update_id) * FROM shipment_updates WHERE shipment_id IS NOT NULL)
) WHERE pick = 1
"""

STATUS_UPDATE_STREAM_SQL = _LATEST

SHIPMENT_STATUS_HISTORY_SQL = f"""
SELECT shipment_id, list(status ORDER BY event_time, update_id) AS statuses,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time, count(*) AS events
FROM ({_DISTINCT_EVENTS}) WHERE shipment_id IS NOT NULL
GROUP BY shipment_id
"""

STATUS_UPDATE_MERGE_SQL = f"""
WITH latest AS ({_LATEST})
SELECT s.shipment_id, s.customer_id, s.warehouse_id, s.carrier_id, s.shipment_date, s.expected_delivery_date,
       CASE WHEN l.shipment_id IS NOT NULL THEN l.actual_delivery_date ELSE s.actual_delivery_date END
         AS actual_delivery_date,
       CASE WHEN l.shipment_id IS NOT NULL THEN l.status ELSE s.status END AS status,
       s.package_weight_kg, s.shipping_cost, s.destination_region
FROM shipments s LEFT JOIN latest l ON s.shipment_id = l.shipment_id
"""

HOURLY_STATUS_EVENTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (time_bucket(INTERVAL 1 HOUR, event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC'
         AS window_end,
       status, count(*) AS events
FROM ({_DISTINCT_EVENTS})
GROUP BY 1, 2, 3
"""

STATUS_TRANSITION_TIMES_SQL = f"""
WITH events AS (
  SELECT *, lag(status) OVER (PARTITION BY shipment_id ORDER BY event_time, update_id) AS earlier
  FROM ({_DISTINCT_EVENTS}) WHERE shipment_id IS NOT NULL
),
stays AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status,
         (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 3.6e9 AS hours
  FROM events WHERE earlier IS DISTINCT FROM status
  WINDOW w AS (PARTITION BY shipment_id ORDER BY event_time, update_id)
)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS mean_hours,
       quantile_disc(hours, 0.5) AS p50_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM stays WHERE from_status IS NOT NULL GROUP BY ALL
"""

LATE_SHIPMENT_ALERTS_SQL = """
WITH expected AS (SELECT shipment_id, max(expected_delivery_date) AS expected_delivery_date
                  FROM shipments GROUP BY shipment_id HAVING max(expected_delivery_date) IS NOT NULL),
late AS (SELECT u.*, e.expected_delivery_date,
                coalesce(u.actual_delivery_date, CAST(u.event_time AT TIME ZONE 'UTC' AS DATE)) AS day
         FROM shipment_updates u JOIN expected e USING (shipment_id))
SELECT DISTINCT ON (shipment_id) shipment_id, update_id, status, received_at, expected_delivery_date,
       CAST(day - expected_delivery_date AS INTEGER) AS days_late
FROM late WHERE day > expected_delivery_date AND status <> 'Cancelled'
ORDER BY shipment_id, received_at, update_id
"""

MONTH_END_RESTATEMENT_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
closes AS (SELECT month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS closed FROM months),
known AS (SELECT * FROM closes JOIN shipment_updates ON event_time < closed WHERE shipment_id IS NOT NULL),
restated AS (SELECT DISTINCT ON (month, shipment_id) month, shipment_id, status FROM known
             ORDER BY month, shipment_id, event_time DESC, update_id DESC),
reported AS (SELECT DISTINCT ON (month, shipment_id) month, shipment_id, status FROM known WHERE received_at < closed
             ORDER BY month, shipment_id, event_time DESC, update_id DESC),
sides AS (SELECT *, 1 AS reported, 0 AS restated FROM reported UNION ALL SELECT *, 0, 1 FROM restated),
regions AS (SELECT DISTINCT shipment_id, destination_region FROM shipments)
SELECT month, destination_region, status, CAST(sum(reported) AS BIGINT) AS reported_shipments,
       CAST(sum(restated) AS BIGINT) AS restated_shipments, CAST(sum(restated) - sum(reported) AS BIGINT) AS difference
FROM sides LEFT JOIN regions USING (shipment_id) GROUP BY ALL
"""

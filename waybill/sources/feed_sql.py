"""Reference SQL (DuckDB dialect) of the feed and export queries; each
constant states what the query of the same name returns."""

_DATE_OK = (
    "coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND strftime(CAST(try_strptime({c}, '%Y-%m-%d') AS DATE), '%Y-%m-%d') = {c}, false)"
)
_AMOUNT_OK = (
    "coalesce(regexp_full_match({c}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
    "AND TRY_CAST({c} AS DECIMAL({p},2)) IS NOT NULL, false)"
)

_FIELDS = [
    ("shipment_id", "shipment_id IS NULL"),
    ("customer_id", "customer_id IS NULL"),
    ("warehouse_id", "warehouse_id IS NULL"),
    ("carrier", "cid IS NULL"),
    ("shipment_date", "shipment_date IS NULL OR NOT " + _DATE_OK.format(c="shipment_date")),
    ("expected_delivery_date", "expected_delivery_date IS NULL OR NOT " + _DATE_OK.format(c="expected_delivery_date")),
    (
        "actual_delivery_date",
        "actual_delivery_date IS NULL OR (actual_delivery_date <> '' AND NOT "
        + _DATE_OK.format(c="actual_delivery_date")
        + ")",
    ),
    ("status", "status IS NULL"),
    ("package_weight_kg", "package_weight_kg IS NULL OR NOT " + _AMOUNT_OK.format(c="package_weight_kg", p=10)),
    ("shipping_cost", "shipping_cost IS NULL OR NOT " + _AMOUNT_OK.format(c="shipping_cost", p=12)),
    ("destination_region", "destination_region IS NULL"),
]

_REASON = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in _FIELDS) + " END"
_RAW = "CASE reason " + " ".join(f"WHEN '{name}' THEN {name}" for name, _ in _FIELDS) + " END"

_VALIDATED = f"""
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM shipment_feed),
joined AS (SELECT l.*, k.carrier_id AS cid FROM lines l LEFT JOIN carriers k ON l.carrier = k.carrier_name),
validated AS (SELECT *, {_REASON} AS reason FROM joined)
"""

FEED_VALIDATION_SQL = _VALIDATED + f"SELECT file_name, line_no, reason, {_RAW} AS raw_value FROM validated WHERE reason IS NOT NULL"

FEED_INGEST_SQL = _VALIDATED + """
SELECT file_name, line_no, shipment_id, customer_id, warehouse_id, cid AS carrier_id,
       CAST(try_strptime(shipment_date, '%Y-%m-%d') AS DATE) AS shipment_date,
       CAST(try_strptime(expected_delivery_date, '%Y-%m-%d') AS DATE) AS expected_delivery_date,
       CAST(try_strptime(nullif(actual_delivery_date, ''), '%Y-%m-%d') AS DATE) AS actual_delivery_date,
       status, TRY_CAST(package_weight_kg AS DECIMAL(10,2)) AS package_weight_kg,
       TRY_CAST(shipping_cost AS DECIMAL(12,2)) AS shipping_cost, destination_region
FROM validated WHERE reason IS NULL
"""

CARRIER_KEY_ASSIGNMENT_SQL = """
WITH texts AS (SELECT carrier, count(*) AS feed_rows FROM shipment_feed
               WHERE carrier IS NOT NULL AND carrier <> '' GROUP BY carrier),
candidates AS (SELECT * FROM texts t
               WHERE NOT EXISTS (SELECT 1 FROM carriers k WHERE k.carrier_name = t.carrier))
SELECT carrier AS carrier_name,
       CAST((SELECT coalesce(max(carrier_id), 0) FROM carriers) + row_number() OVER (ORDER BY carrier) AS BIGINT)
         AS carrier_id,
       feed_rows
FROM candidates
"""

CSV_EXPORT_SQL = """
SELECT nullif(s.shipment_id, '') AS shipment_id, nullif(s.customer_id, '') AS customer_id,
       nullif(s.warehouse_id, '') AS warehouse_id, nullif(k.carrier_name, '') AS carrier,
       strftime(s.shipment_date, '%Y-%m-%d') AS shipment_date,
       strftime(s.expected_delivery_date, '%Y-%m-%d') AS expected_delivery_date,
       strftime(s.actual_delivery_date, '%Y-%m-%d') AS actual_delivery_date,
       nullif(s.status, '') AS status,
       CAST(s.package_weight_kg AS VARCHAR) AS package_weight_kg,
       CAST(s.shipping_cost AS VARCHAR) AS shipping_cost,
       nullif(s.destination_region, '') AS destination_region
FROM shipments s LEFT JOIN carriers k ON s.carrier_id = k.carrier_id
"""

REPEATED_FEED_FILES_SQL = """
WITH per_line AS (SELECT file_name, line_no, count(*) AS copies FROM shipment_feed GROUP BY file_name, line_no)
SELECT file_name, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) AS distinct_lines,
       count(*) FILTER (WHERE copies > 1) AS repeated_lines,
       count(*) FILTER (WHERE copies > 1) = count(*) AS whole_file_repeated
FROM per_line GROUP BY file_name HAVING count(*) FILTER (WHERE copies > 1) > 0
"""

"""Reference SQL (DuckDB dialect) of the daily run and the branch
reconciliation, which combine both branches."""

from waybill.plans.etl_sql import PROCESSED_SHIPMENTS_SQL, QUALITY_GATE_SQL
from waybill.plans.mart_sql import MODEL_TESTS_SQL, SHIPMENTS_ENRICHED_SQL

DAILY_RUN_SQL = f"""
WITH gate AS ({QUALITY_GATE_SQL}),
tests AS ({MODEL_TESTS_SQL})
SELECT 'etl' AS step, 1 AS position,
       CASE WHEN gate_status = 'pass' THEN 'succeeded' ELSE 'failed' END AS outcome FROM gate
UNION ALL SELECT 'models', 2, CASE WHEN gate_status = 'pass' THEN 'succeeded' ELSE 'skipped' END FROM gate
UNION ALL SELECT 'tests', 3,
       CASE WHEN gate_status <> 'pass' THEN 'skipped'
            WHEN (SELECT count(*) FROM tests WHERE NOT passed) > 0 THEN 'failed'
            ELSE 'succeeded' END FROM gate
"""

BRANCH_RECONCILIATION_SQL = f"""
WITH mart AS (SELECT destination_region AS region, count(*) AS n FROM ({SHIPMENTS_ENRICHED_SQL}) GROUP BY 1),
etl AS (SELECT destination_region AS region, count(*) AS n FROM ({PROCESSED_SHIPMENTS_SQL}) GROUP BY 1)
SELECT CASE WHEN m.n IS NOT NULL THEN m.region ELSE e.region END AS destination_region,
       coalesce(m.n, 0) AS mart_rows, coalesce(e.n, 0) AS etl_rows,
       coalesce(m.n, 0) - coalesce(e.n, 0) AS difference
FROM mart m FULL OUTER JOIN etl e ON m.region IS NOT DISTINCT FROM e.region
"""

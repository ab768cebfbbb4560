"""Reference SQL (DuckDB dialect) of the daily intake's mart."""

from waybill.operators.events_sql import STATUS_UPDATE_MERGE_SQL
from waybill.plans.mart_sql import PERFORMANCE_MART_SQL
from waybill.schemas import SHIPMENT_COLUMNS
from waybill.sources.feed_sql import FEED_INGEST_SQL

_COLUMNS = ", ".join(SHIPMENT_COLUMNS)

# Each step reads the table that the step before it leaves, under the same name.
_MERGED = STATUS_UPDATE_MERGE_SQL.replace("FROM shipments s", "FROM all_shipments s")
_MART = PERFORMANCE_MART_SQL.replace("FROM shipments s", "FROM updated_shipments s")

INTAKE_RUN_SQL = f"""
WITH feed_rows AS ({FEED_INGEST_SQL}),
all_shipments AS (SELECT {_COLUMNS} FROM shipments UNION ALL SELECT {_COLUMNS} FROM feed_rows),
updated_shipments AS ({_MERGED})
SELECT * FROM ({_MART})
"""

"""Shipment delivery analytics on Spark.

The package reads a fact table of shipments with its customer, warehouse and
carrier dimensions and builds two independent products from them:

* the ETL branch (:mod:`waybill.plans.etl`): deduplicate and clean the rows,
  attach dimension attributes, derive delivery metrics and per-customer
  history, gate the output on a quality report, publish partitioned Parquet and
  the carrier and regional reports;
* the mart branch (:mod:`waybill.plans.mart`): staging views over the raw
  tables, an enriched table, a regional performance mart and its data tests.

Everything is a ``DataFrame -> DataFrame`` or ``-> Column`` function over
Spark's built-in operators, so Catalyst plans the work; nothing runs at import.
"""

__all__ = ["schemas"]

"""Sources and sinks: table reads, range scans, JDBC, Parquet, CSV, catalog, feed."""

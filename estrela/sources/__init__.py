"""Sources and sinks: Parquet tables, catalog tables and zipped CSV archives."""

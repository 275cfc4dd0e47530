"""Sources and sinks: Parquet table folders, CSV sources and reports, catalog tables."""

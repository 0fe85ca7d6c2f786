"""Sources and sinks: Parquet tables, text and result files, databases and the shared scratch directory."""

"""Sources and sinks: Parquet tables, delivered CSV files and line tables."""

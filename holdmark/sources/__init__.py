"""Sources and sinks: Parquet tables, CSV and JSON files, rate config, generators."""

"""Sources and sinks: table scans, case-file parsing, ORC/Parquet writers and merges."""

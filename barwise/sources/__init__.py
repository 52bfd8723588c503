"""Sources and sinks: vendor delivery readers, typed bars, and Parquet,
JSON-lines and CSV files with exact round trips."""

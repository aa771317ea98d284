"""Data sources and sinks: CSV files, Parquet batch tables, logs and the model registry."""

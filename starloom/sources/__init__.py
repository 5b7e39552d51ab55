"""Data sources and sinks: Parquet inputs, raw CSV folders and the warehouse."""

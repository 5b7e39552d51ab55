"""Data quality checks for the constraints that Parquet tables do not enforce."""

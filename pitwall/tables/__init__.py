"""Parquet tables in the Spark catalog: writes, row-level changes and history tracking."""

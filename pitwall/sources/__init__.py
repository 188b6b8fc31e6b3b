"""The eight feeds and their data sources: CSV and JSON files in a landing zone, or a Parquet archive."""

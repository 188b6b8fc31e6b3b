"""End-to-end jobs over a delivery archive, each a function of ``(spark, archive_dir)`` that returns a DataFrame.

Jobs that write data use a new database in the shared scratch space, which makes them safe
for trial runs, audits and backfill dry runs. Any other parameters have defaults. Each module has a
matching ``<module>_sql`` with an independent reference implementation in DuckDB SQL.
"""

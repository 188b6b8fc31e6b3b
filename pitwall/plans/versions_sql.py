"""DuckDB SQL for the change history and time travel queries."""

from pitwall.plans import tables_sql as tables

_VERSIONS_TEMPLATE = "SELECT file_date, row_number() OVER (ORDER BY file_date) AS version FROM {} GROUP BY file_date"

DRIVER_CHANGES = f"""
    WITH versions AS ({_VERSIONS_TEMPLATE.format("drivers")}),
    listed AS (
        SELECT version, driver_id, struct_pack(driver_ref, number, code, name, dob, nationality) AS details
        FROM ({tables.LISTED_DRIVERS}) JOIN versions USING (file_date)
    ),
    compared AS (
        SELECT version, driver_id, coalesce(details, earlier) AS shown,
               CASE WHEN earlier IS NULL THEN 'insert' WHEN details IS NULL THEN 'delete' ELSE 'update' END AS change
        FROM listed
        FULL JOIN (SELECT version + 1 AS version, driver_id, details AS earlier FROM listed) USING (version, driver_id)
        WHERE details IS DISTINCT FROM earlier
    )
    SELECT version, driver_id, CAST(file_date AS TIMESTAMP) AS changed_at, change, shown.*
    FROM compared JOIN versions USING (version)
"""

RESULT_VERSIONS = f"""
    WITH packed AS (
        SELECT file_date, result_id, race_id,
               struct_pack(driver_id, constructor_id, number, grid, position, position_text, position_order, points,
                           laps, "time", milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed) AS later
        FROM ({tables.VALID_RESULTS})
    ),
    compared AS (
        SELECT *, lag(later) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS earlier FROM packed
    ),
    counted AS (
        SELECT version, CAST(file_date AS TIMESTAMP) AS committed_at,
               count(later) - count(earlier) AS rows_inserted,
               count(earlier) FILTER (earlier IS DISTINCT FROM later) AS rows_updated,
               count(earlier) FILTER (earlier IS NOT DISTINCT FROM later) AS rows_unchanged
        FROM ({_VERSIONS_TEMPLATE.format("results")}) LEFT JOIN compared USING (file_date) GROUP BY ALL
    )
    SELECT *, CAST(sum(rows_inserted) OVER (ORDER BY version) AS BIGINT) AS table_rows FROM counted
"""

RESULTS_AT_SECOND_VERSION = f"""
    SELECT result_id, race_id, driver_id, constructor_id, position, points, file_date
    FROM ({tables.VALID_RESULTS}) JOIN ({_VERSIONS_TEMPLATE.format("results")}) USING (file_date)
    WHERE version <= 2 QUALIFY version = max(version) OVER (PARTITION BY result_id, race_id)
"""

LAPS_AT_AUDIT_TIMESTAMP = f"""
    SELECT * FROM ({tables.VALID_LAPS}) WHERE file_date <= TIMESTAMP '2021-04-01 12:00:00'
    QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id, driver_id, lap)
"""

DRIVERS_AFTER_RESTORE = f"""
    SELECT * EXCLUDE (file_date), file_date < (SELECT max(file_date) FROM drivers) AS restored
    FROM ({tables.LISTED_DRIVERS})
    WHERE file_date IN ((SELECT min(file_date) FROM drivers), (SELECT max(file_date) FROM drivers))
    QUALIFY file_date = max(file_date) OVER (PARTITION BY driver_id)
"""

ENTRIES_AFTER_PRUNING = f"""
    WITH entries AS (
        SELECT file_date, lead(file_date) OVER (PARTITION BY result_id, race_id ORDER BY file_date) AS superseded_on
        FROM ({tables.VALID_RESULTS})
    )
    SELECT retain_hours, file_date, count(*) AS entries_written,
           count(*) FILTER (
               superseded_on IS NULL OR superseded_on > (SELECT max(file_date) FROM results) - to_hours(retain_hours)
           ) AS entries_kept
    FROM (SELECT *, unnest([168, 0]) AS retain_hours FROM entries) GROUP BY retain_hours, file_date
"""

CONVERTED_DRIVERS = f"""
    SELECT unnest(['table', 'folder']) AS source, * EXCLUDE (file_date), 0 AS version, 'insert' AS change
    FROM ({tables.CURRENT_DRIVERS})
"""

PIT_STOP_WRITE_LOG = """
    WITH writes AS (
        SELECT 0 AS step, NULL AS file_date, 'create' AS operation, 0 AS rows_added, 0 AS rows_removed
        UNION ALL SELECT 1, file_date, 'append', count(*), 0 FROM pit_stops GROUP BY file_date
        UNION ALL SELECT 2, NULL, 'delete', 0, count(*) FROM pit_stops WHERE milliseconds IS NULL
        UNION ALL SELECT 3, NULL, 'append', count(*), 0 FROM pit_stops
    )
    SELECT row_number() OVER so_far - 1 AS version, operation, rows_added, rows_removed,
           CAST(sum(rows_added - rows_removed) OVER so_far AS BIGINT) AS table_rows
    FROM writes WINDOW so_far AS (ORDER BY step, file_date)
"""

"""DuckDB SQL equivalents of the data quality checks."""

from pitwall.plans import tables_sql as tables

DELIVERY_PROFILE = """
    SELECT file_date, raceId AS race_id, count(*) AS row_count, count(DISTINCT driverId) AS drivers
    FROM results GROUP BY ALL
"""

RACE_PROFILE = f"""
    SELECT race_year, race_id, count(*) AS row_count, max(file_date) AS last_file_date,
           CAST(sum(count(*)) OVER (PARTITION BY race_year) AS BIGINT) AS season_rows
    FROM ({tables.RACE_RESULTS}) GROUP BY race_year, race_id
"""

DUPLICATE_ENTRIES = f"""
    SELECT result_id, race_id, driver_id, position, points, file_date,
           count(*) OVER (PARTITION BY race_id, driver_id) AS copies
    FROM ({tables.STORED_RESULTS}) QUALIFY copies > 1
"""

RECONCILED_DELIVERIES = f"""
    WITH counts AS (
        SELECT file_date, count(*) FILTER (kind IN ('keyed', 'refused')) AS rows_read,
               count(*) FILTER (kind = 'refused') AS rows_refused, count(*) FILTER (kind = 'accepted') AS rows_accepted,
               count(*) FILTER (kind = 'current') AS rows_current
        FROM (
            SELECT file_date, if(raceId IS NULL, 'refused', 'keyed') AS kind FROM results
            UNION ALL SELECT file_date, 'accepted' FROM ({tables.VALID_RESULTS})
            UNION ALL SELECT file_date, 'current' FROM ({tables.STORED_RESULTS})
        )
        GROUP BY ALL
    )
    SELECT file_date, rows_read, rows_refused, rows_read - rows_refused - rows_accepted AS rows_duplicate,
           rows_accepted, rows_current, CAST(sum(rows_current) OVER () AS BIGINT) AS table_rows
    FROM counts
"""

ORPHAN_RESULTS = f"""
    SELECT file_date, result_id, race_id, driver_id, constructor_id,
           race.race_id IS NULL AS missing_race,
           race.race_id IS NOT NULL AND track.circuit_id IS NULL AS missing_circuit,
           person.driver_id IS NULL AS missing_driver,
           outfit.constructor_id IS NULL AS missing_constructor
    FROM ({tables.VALID_RESULTS})
    LEFT JOIN ({tables.LISTED_RACES}) race USING (file_date, race_id)
    LEFT JOIN ({tables.LISTED_CIRCUITS}) track USING (file_date, circuit_id)
    LEFT JOIN ({tables.LISTED_DRIVERS}) person USING (file_date, driver_id)
    LEFT JOIN ({tables.LISTED_CONSTRUCTORS}) outfit USING (file_date, constructor_id)
    WHERE missing_race OR missing_circuit OR missing_driver OR missing_constructor
"""

_FEED_KEYS_TEMPLATE = """
    SELECT '{feed}' AS feed, file_date, raceId AS race_id, driverId IS NULL OR {part} IS NULL AS has_null,
           sum(repeats) AS copies, count(*) AS variants
    FROM (SELECT *, count(*) AS repeats FROM {feed} GROUP BY ALL) GROUP BY file_date, raceId, driverId, {part}
"""
KEY_VIOLATIONS = f"""
    SELECT feed, file_date, race_id, CAST(sum(copies) AS BIGINT) AS rows_read,
           CAST(sum(if(has_null, copies, 0)) AS BIGINT) AS null_key_rows,
           count(*) FILTER (NOT has_null AND copies > 1 AND variants = 1) AS repeated_keys,
           count(*) FILTER (NOT has_null AND variants > 1) AS conflicting_keys
    FROM ({_FEED_KEYS_TEMPLATE.format(feed="lap_times", part="lap")} UNION ALL {_FEED_KEYS_TEMPLATE.format(feed="pit_stops", part="stop")})
    GROUP BY ALL HAVING null_key_rows > 0 OR repeated_keys > 0 OR conflicting_keys > 0
"""

LAP_DISCREPANCIES = f"""
    WITH timed AS (
        SELECT race_id, driver_id, count(*) AS timed_laps, CAST(sum(milliseconds) AS BIGINT) AS timed_ms
        FROM ({tables.STORED_LAPS}) GROUP BY ALL
    )
    SELECT timed.*, laps AS result_laps, milliseconds AS result_ms,
           CASE WHEN result_id IS NULL THEN 'no_result' WHEN laps <> timed_laps THEN 'lap_count'
                WHEN milliseconds <> timed_ms THEN 'race_time' END AS finding
    FROM timed LEFT JOIN ({tables.LATEST_RESULTS}) USING (race_id, driver_id)
    WHERE finding IS NOT NULL
"""

_ENTRIES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, file_date, raceId, driverId FROM {feed}"
    for feed in ("results", "pit_stops", "lap_times", "qualifying")
)
EXACT_FEED_CARDINALITY = f"""
    SELECT feed, file_date, count(*) AS row_count, count(DISTINCT raceId) AS races, count(DISTINCT driverId) AS drivers,
           count(DISTINCT (raceId, driverId)) FILTER (raceId IS NOT NULL AND driverId IS NOT NULL) AS entries
    FROM ({_ENTRIES}) GROUP BY GROUPING SETS ((feed, file_date), (feed))
"""

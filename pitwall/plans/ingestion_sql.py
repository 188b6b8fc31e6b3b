"""DuckDB SQL equivalents of the ingestion outputs. The load timestamp is omitted because it is non-deterministic."""

from pitwall.plans import tables_sql as tables

_WITH_LINEAGE = (
    "SELECT * EXCLUDE (file_date), 'timing_feed' AS data_source, file_date FROM"
)

PROCESSED_CIRCUITS = f"{_WITH_LINEAGE} ({tables.CURRENT_CIRCUITS})"
PROCESSED_RACES = f"{_WITH_LINEAGE} ({tables.CURRENT_RACES})"
PROCESSED_CONSTRUCTORS = f"{_WITH_LINEAGE} ({tables.CURRENT_CONSTRUCTORS})"
PROCESSED_DRIVERS = f"{_WITH_LINEAGE} ({tables.CURRENT_DRIVERS})"
PROCESSED_RESULTS = f"{_WITH_LINEAGE} ({tables.STORED_RESULTS})"
PROCESSED_PIT_STOPS = f"{_WITH_LINEAGE} ({tables.STORED_STOPS})"
PROCESSED_LAP_TIMES = f"{_WITH_LINEAGE} ({tables.STORED_LAPS})"
PROCESSED_QUALIFYING = f"{_WITH_LINEAGE} ({tables.STORED_QUALIFYING})"

_FULL_FEED_ID_COLUMNS = {
    "circuits": "circuitId",
    "races": "raceId",
    "constructors": "constructorId",
    "drivers": "driverId",
}
_VALID_KEYS = {
    "results": (tables.VALID_RESULTS, "result_id, race_id"),
    "pit_stops": (tables.VALID_STOPS, "race_id, driver_id, stop"),
    "lap_times": (tables.VALID_LAPS, "race_id, driver_id, lap"),
    "qualifying": (tables.VALID_QUALIFYING, "qualify_id, race_id"),
}
_FULL_LOADS = [f"""
    SELECT '{feed}' AS feed, file_date, count(*) AS rows_read, count(DISTINCT {id_column}) AS rows_stored
    FROM {feed} GROUP BY file_date
    """ for feed, id_column in _FULL_FEED_ID_COLUMNS.items()]
_INCREMENTAL_LOADS = [f"""
    SELECT '{feed}', file_date, rows_read,
           (SELECT count(*) FROM (SELECT min(file_date) AS since FROM ({valid_rows_sql}) GROUP BY {merge_key})
            WHERE since <= delivery.file_date)
    FROM (SELECT file_date, count(*) AS rows_read FROM {feed} GROUP BY file_date) delivery
    """ for feed, (valid_rows_sql, merge_key) in _VALID_KEYS.items()]
LOAD_REPORTS = "UNION ALL".join(_FULL_LOADS + _INCREMENTAL_LOADS)

RESULTS_AFTER_RELOAD = f"""
    WITH last_two AS (SELECT DISTINCT file_date FROM results ORDER BY file_date DESC LIMIT 2)
    SELECT result_id, race_id, driver_id, position, points, file_date
    FROM ({tables.VALID_RESULTS})
    QUALIFY row_number() OVER (
        PARTITION BY result_id, race_id ORDER BY file_date = (SELECT min(file_date) FROM last_two) DESC, file_date DESC
    ) = 1
"""

REJECTED_RECORDS = f"""
    SELECT feed, file_date, reason, count(*) AS rows_refused
    FROM (
        SELECT 'results' AS feed, file_date, 'null_key' AS reason FROM results WHERE raceId IS NULL
        UNION ALL
        SELECT 'qualifying', file_date, 'null_key' FROM qualifying WHERE raceId IS NULL
        UNION ALL
        SELECT 'lap_times', file_date, if(driver_id IS NULL OR lap IS NULL, 'null_key', 'conflicting_key')
        FROM ({tables.DELIVERED_LAPS}) ANTI JOIN ({tables.VALID_LAPS}) USING (file_date, race_id, driver_id, lap)
        UNION ALL
        SELECT 'pit_stops', file_date, if(driver_id IS NULL OR stop IS NULL, 'null_key', 'conflicting_key')
        FROM ({tables.DELIVERED_STOPS}) ANTI JOIN ({tables.VALID_STOPS}) USING (file_date, race_id, driver_id, stop)
    )
    GROUP BY ALL
"""

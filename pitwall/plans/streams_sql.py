"""DuckDB SQL for the final state of the streaming sinks after all input is processed."""

from pitwall.plans import tables_sql as tables

LATEST_RESULTS = f"""
    SELECT race_id, driver_id, result_id, constructor_id, grid, position, points, file_date
    FROM ({tables.LATEST_RESULTS})
"""

LIVE_CONSTRUCTOR_STANDINGS = f"""
    SELECT race_year, outfit.name AS team, {tables.STANDING_MEASURES}
    FROM ({tables.LATEST_RESULTS})
    JOIN ({tables.CURRENT_RACES}) USING (race_id)
    JOIN ({tables.CURRENT_CONSTRUCTORS}) outfit USING (constructor_id)
    WHERE race_year IS NOT NULL GROUP BY race_year, outfit.name
"""

LAP_TOTALS = f"""
    SELECT race_id, driver_id, count(*) AS laps, max(lap) AS last_lap,
           first(position ORDER BY lap DESC) AS last_position,
           CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS best_ms
    FROM ({tables.STORED_LAPS}) GROUP BY ALL
"""

RESULT_FILE_RECEIPTS = r"""
    WITH files AS (SELECT * FROM landing_files WHERE feed = 'results'),
    parsed AS (
        SELECT file_id, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS record
        FROM (SELECT file_id, unnest(string_split(content, chr(10))) AS line FROM files)
        WHERE regexp_matches(line, '[^ \t\r]')
    ),
    classified AS (
        SELECT file_id,
               CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'invalid'
                    WHEN json_type(record, '$.resultId') IN ('BIGINT', 'UBIGINT')
                     AND json_type(record, '$.raceId') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(record, '$.resultId') AS BIGINT) IS NOT NULL
                     AND TRY_CAST(json_extract_string(record, '$.raceId') AS BIGINT) IS NOT NULL THEN 'loaded'
                    ELSE 'keyless' END AS outcome
        FROM parsed
    )
    SELECT file_id, file_date, count(outcome) AS lines, count(*) FILTER (outcome = 'invalid') AS invalid_lines,
           count(*) FILTER (outcome = 'keyless') AS keyless_lines, count(*) FILTER (outcome = 'loaded') AS loaded_lines
    FROM files LEFT JOIN classified USING (file_id) GROUP BY ALL
"""

"""DuckDB SQL equivalents of the storage job outputs."""

from pitwall.plans import tables_sql as tables

LAPS_OF_LATEST_DELIVERY_PER_RACE = f"""
    SELECT * FROM ({tables.DELIVERED_LAPS}) QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id)
"""

RACE_REPLACEMENTS = """
    SELECT file_date, raceId AS race_id, lag(count(*), 1, 0) OVER deliveries AS rows_dropped,
           count(*) AS rows_appended, lead(file_date) OVER deliveries IS NULL AS is_current
    FROM results WHERE raceId IS NOT NULL GROUP BY file_date, raceId
    WINDOW deliveries AS (PARTITION BY raceId ORDER BY file_date)
"""

FIRST_DELIVERED_QUALIFYING = f"""
    SELECT * FROM ({tables.VALID_QUALIFYING})
    QUALIFY file_date = min(file_date) OVER (PARTITION BY qualify_id, race_id)
"""

RESULTS_PER_CONSTRUCTOR = """
    SELECT constructorId AS constructor_id, count(*) AS row_count, count(DISTINCT raceId) AS races,
           CAST(sum(points) AS DOUBLE) AS total_points
    FROM results GROUP BY ALL
"""

RESULTS_PER_STATUS = """
    SELECT file_date, statusId AS status_id, count(*) AS rows_by_name, count(*) AS rows_by_path
    FROM results GROUP BY ALL
"""

SEASON_SHEET = f"""
    SELECT race_id, driver_id, race_name, circuit_location, driver_name, team, grid, points, position
    FROM ({tables.RACE_RESULTS}) WHERE race_year = 2020
"""

APPENDED_EXTRACT = f"""
    WITH extracted AS (
        SELECT race_year, race_name, driver_name, team, grid, points, position FROM ({tables.RACE_RESULTS})
    )
    SELECT * FROM extracted WHERE race_year = 2020 UNION ALL SELECT * FROM extracted
"""

RESCORED_RESULTS = f"""
    SELECT result_id, race_id, driver_id, constructor_id, position,
           CASE WHEN position <= 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points, file_date
    FROM ({tables.STORED_RESULTS})
"""

RESULTS_WITHOUT_UNSCORED = f"""
    SELECT result_id, race_id, driver_id, constructor_id, position, points, file_date
    FROM ({tables.STORED_RESULTS}) WHERE (position > 10) IS NOT TRUE AND (points = 0) IS NOT TRUE
"""

SEASONS_BY_SOURCE = f"""
    SELECT source, race_year, race_id, driver_id, driver_name, team, points, position
    FROM ({tables.RACE_RESULTS})
    JOIN (VALUES ('session_view', 2018), ('global_view', 2019), ('permanent_view', 2014), ('parameter', 2020))
        routes (source, race_year) USING (race_year)
"""

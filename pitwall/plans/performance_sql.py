"""DuckDB SQL equivalents of the performance reports that have exact results."""

from pitwall.plans import tables_sql as tables

_SEASONS = f"SELECT race_id, race_year FROM ({tables.CURRENT_RACES}) WHERE race_year IS NOT NULL"

QUALIFYING_CONVERSION = f"""
    SELECT race_year, driver_id, count(*) AS entries, count(*) FILTER (qualified.position = 1) AS poles,
           count(*) FILTER (qualified.position = 1 AND finished.position = 1) AS wins_from_pole,
           count(finished.position) AS classified,
           avg(CAST(qualified.position AS BIGINT) - finished.position) AS avg_places_gained
    FROM ({tables.LATEST_QUALIFYING}) qualified
    JOIN ({tables.LATEST_RESULTS}) finished USING (race_id, driver_id)
    JOIN ({_SEASONS}) USING (race_id)
    WHERE qualified.position IS NOT NULL GROUP BY ALL
"""

PIT_CREW_RANKING = f"""
    SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY median_ms) AS INTEGER) AS rank
    FROM (
        SELECT race_year, constructor_id, count(*) AS stops, min(stop.milliseconds) AS best_ms,
               median(CAST(stop.milliseconds AS DOUBLE)) AS median_ms
        FROM (SELECT race_id, driver_id, milliseconds FROM ({tables.STORED_STOPS})) stop
        JOIN ({tables.LATEST_RESULTS}) USING (race_id, driver_id)
        JOIN ({_SEASONS}) USING (race_id)
        WHERE stop.milliseconds IS NOT NULL AND constructor_id IS NOT NULL GROUP BY ALL
    )
"""

FASTEST_LAPS = f"""
    SELECT race_id, driver_id, lap, milliseconds,
           CAST(rank() OVER (PARTITION BY race_id ORDER BY milliseconds) AS INTEGER) AS lap_rank, name AS driver_name
    FROM ({tables.STORED_LAPS}) LEFT JOIN ({tables.CURRENT_DRIVERS}) USING (driver_id)
    WHERE milliseconds IS NOT NULL QUALIFY lap_rank <= 3
"""

STINT_PACE = f"""
    WITH pits AS (SELECT DISTINCT race_id, driver_id, lap AS pit_lap FROM ({tables.STORED_STOPS})),
    placed AS (
        SELECT race_id, driver_id, lap, CAST(1 + count(*) FILTER (pit_lap < lap) AS INTEGER) AS stint,
               CASE WHEN lap != 1 AND count(*) FILTER (pit_lap = lap) = 0 THEN milliseconds END AS clean_ms
        FROM ({tables.STORED_LAPS}) LEFT JOIN pits USING (race_id, driver_id)
        GROUP BY race_id, driver_id, lap, milliseconds
    )
    SELECT race_id, driver_id, stint, count(*) AS laps, min(lap) AS first_lap, max(lap) AS last_lap,
           count(clean_ms) AS clean_laps, avg(clean_ms) AS avg_ms,
           CASE WHEN clean_laps > 1 THEN regr_intercept(clean_ms, lap) + regr_slope(clean_ms, lap) * first_lap END
               AS trend_start_ms,
           CASE WHEN clean_laps > 1 THEN regr_intercept(clean_ms, lap) + regr_slope(clean_ms, lap) * last_lap END
               AS trend_end_ms
    FROM placed GROUP BY race_id, driver_id, stint
"""

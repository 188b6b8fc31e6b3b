"""DuckDB SQL equivalents of the presentation job outputs. See ``tables_sql`` for the four presentation tables."""

from pitwall.plans import tables_sql as tables

SCORES_WITH_CURRENT_NAMES = f"""
    SELECT result_id, race_id, race_year, person.name AS driver_name, outfit.name AS team_name, position, points,
           11 - position AS calculated_points
    FROM ({tables.STORED_RESULTS})
    JOIN ({tables.CURRENT_RACES}) USING (race_id)
    JOIN ({tables.CURRENT_DRIVERS}) person USING (driver_id)
    JOIN ({tables.CURRENT_CONSTRUCTORS}) outfit USING (constructor_id)
    WHERE position <= 10
"""

SEASONS_BY_DELIVERY = f"""
    SELECT race_year, file_date, count(*) AS result_rows, count(DISTINCT race_id) AS races,
           count(*) FILTER (position = 1) AS wins, CAST(sum(points) AS DOUBLE) AS total_points
    FROM ({tables.RACE_RESULTS}) GROUP BY ALL
"""

STAGED_SCORES = f"""
    SELECT file_date, race_id, driver_id, race_year, driver_name, team AS team_name, position, points,
           11 - position AS calculated_points
    FROM ({tables.RESULTS_WITH_NAMES}) WHERE position <= 10
"""

PENDING_RESULTS = f"""
    WITH delivered AS (SELECT * FROM ({tables.VALID_RESULTS}) WHERE driver_id IS NOT NULL),
    held AS (
        SELECT * FROM delivered ANTI JOIN ({tables.DELIVERED_RACE_RESULTS}) USING (race_id, driver_id, file_date)
    ),
    events AS (
        SELECT held.file_date, held.result_id, 'superseded' AS status, later.file_date AS settled_date,
               NULL AS race_year, NULL AS team
        FROM held JOIN delivered later USING (race_id, driver_id)
        UNION ALL
        SELECT held.delivered_on, result_id, 'recovered', file_date, race_year, outfit.name
        FROM (SELECT * RENAME (file_date AS delivered_on) FROM held) held
        JOIN ({tables.LISTED_RACES}) USING (race_id)
        JOIN ({tables.LISTED_CIRCUITS}) USING (circuit_id, file_date)
        JOIN ({tables.LISTED_DRIVERS}) USING (driver_id, file_date)
        JOIN ({tables.LISTED_CONSTRUCTORS}) outfit USING (constructor_id, file_date)
    ),
    outcomes AS (
        SELECT * FROM events WHERE settled_date > file_date
        QUALIFY row_number() OVER (PARTITION BY file_date, result_id ORDER BY settled_date, status DESC) = 1
    )
    SELECT file_date, result_id, race_id, driver_id, position, points, coalesce(status, 'waiting') AS status,
           settled_date, race_year, team
    FROM held LEFT JOIN outcomes USING (file_date, result_id)
"""

RESTATED_RESULTS = f"""
    WITH race AS (SELECT DISTINCT ON (race_id) * FROM ({tables.LISTED_RACES}) ORDER BY file_date DESC),
    person AS (SELECT DISTINCT ON (driver_id) * FROM ({tables.LISTED_DRIVERS}) ORDER BY file_date DESC),
    outfit AS (SELECT DISTINCT ON (constructor_id) * FROM ({tables.LISTED_CONSTRUCTORS}) ORDER BY file_date DESC)
    SELECT race_id, driver_id, race.race_year, person.name AS driver_name, person.nationality AS driver_nationality,
           outfit.name AS team, published.race_year AS old_race_year, published.driver_name AS old_driver_name,
           published.driver_nationality AS old_driver_nationality, published.team AS old_team, published.points,
           published.file_date
    FROM ({tables.RACE_RESULTS}) published
    JOIN ({tables.VALID_RESULTS}) USING (race_id, driver_id, file_date)
    JOIN race USING (race_id) JOIN person USING (driver_id) JOIN outfit USING (constructor_id)
    WHERE (race.race_year, person.name, person.nationality, outfit.name)
          IS DISTINCT FROM (old_race_year, old_driver_name, old_driver_nationality, old_team)
"""

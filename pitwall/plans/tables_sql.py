"""DuckDB SQL that derives the warehouse tables from an archive, shared by the other SQL modules."""

DRIVER_NAME = "name.forename || ' ' || name.surname"
RACE_START = """
    CASE WHEN regexp_full_match("time", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN "date" + TRY_CAST("time" AS TIME) END
"""

LISTED_CIRCUITS = """
    SELECT DISTINCT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
           lat AS latitude, lng AS longitude, alt AS altitude, file_date
    FROM circuits
"""
LISTED_RACES = f"""
    SELECT DISTINCT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
           {RACE_START} AS race_timestamp, file_date
    FROM races
"""
LISTED_CONSTRUCTORS = """
    SELECT DISTINCT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
    FROM constructors
"""
LISTED_DRIVERS = f"""
    SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code, {DRIVER_NAME} AS name, dob,
           nationality, file_date
    FROM drivers
"""

CURRENT_CIRCUITS = (
    f"{LISTED_CIRCUITS} WHERE file_date = (SELECT max(file_date) FROM circuits)"
)
CURRENT_RACES = f"{LISTED_RACES} WHERE file_date = (SELECT max(file_date) FROM races)"
CURRENT_CONSTRUCTORS = (
    f"{LISTED_CONSTRUCTORS} WHERE file_date = (SELECT max(file_date) FROM constructors)"
)
CURRENT_DRIVERS = (
    f"{LISTED_DRIVERS} WHERE file_date = (SELECT max(file_date) FROM drivers)"
)

DELIVERED_RESULTS = """
    SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
           grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, "time",
           milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
           fastestLapSpeed AS fastest_lap_speed, file_date
    FROM results
"""
DELIVERED_LAPS = "SELECT raceId AS race_id, driverId AS driver_id, * EXCLUDE (raceId, driverId) FROM lap_times"
DELIVERED_STOPS = "SELECT raceId AS race_id, driverId AS driver_id, * EXCLUDE (raceId, driverId) FROM pit_stops"

VALID_RESULTS = f"""
    SELECT * FROM ({DELIVERED_RESULTS}) WHERE race_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, race_id, driver_id ORDER BY result_id) = 1
"""
VALID_LAPS = f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({DELIVERED_LAPS}))
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY file_date, race_id, driver_id, lap) = 1
"""
VALID_STOPS = f"""
    SELECT * FROM (SELECT DISTINCT * FROM ({DELIVERED_STOPS}))
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY file_date, race_id, driver_id, stop) = 1
"""
VALID_QUALIFYING = """
    SELECT DISTINCT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
           constructorId AS constructor_id, number, position, q1, q2, q3, file_date
    FROM qualifying WHERE raceId IS NOT NULL
"""

STORED_RESULTS = f"""
    SELECT * FROM ({VALID_RESULTS}) QUALIFY file_date = max(file_date) OVER (PARTITION BY result_id, race_id)
"""
STORED_LAPS = f"""
    SELECT * FROM ({VALID_LAPS}) QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id, driver_id, lap)
"""
STORED_STOPS = f"""
    SELECT * FROM ({VALID_STOPS}) QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id, driver_id, stop)
"""
STORED_QUALIFYING = f"""
    SELECT * FROM ({VALID_QUALIFYING}) QUALIFY file_date = max(file_date) OVER (PARTITION BY qualify_id, race_id)
"""

LATEST_RESULTS = f"""
    SELECT * FROM ({DELIVERED_RESULTS}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, result_id) = 1
"""
LATEST_QUALIFYING = f"""
    SELECT * FROM ({VALID_QUALIFYING}) WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC, qualify_id) = 1
"""

RESULTS_WITH_NAMES = f"""
    SELECT race_id, driver_id, race_year, race.name AS race_name, race_timestamp AS race_date, circuit_id,
           person.name AS driver_name, person.number AS driver_number, person.nationality AS driver_nationality,
           outfit.name AS team, grid, fastest_lap, "time" AS race_time, points, position, file_date
    FROM ({VALID_RESULTS}) result
    JOIN ({LISTED_RACES}) race USING (race_id, file_date)
    JOIN ({LISTED_DRIVERS}) person USING (driver_id, file_date)
    JOIN ({LISTED_CONSTRUCTORS}) outfit USING (constructor_id, file_date)
"""
DELIVERED_RACE_RESULTS = f"""
    SELECT race_id, driver_id, race_year, race_name, race_date, location AS circuit_location, driver_name,
           driver_number, driver_nationality, team, grid, fastest_lap, race_time, points, position, file_date
    FROM ({RESULTS_WITH_NAMES}) JOIN ({LISTED_CIRCUITS}) USING (circuit_id, file_date)
"""
RACE_RESULTS = f"""
    SELECT * FROM ({DELIVERED_RACE_RESULTS}) QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id, driver_id)
"""

STANDING_MEASURES = """
    CAST(sum(points) AS DOUBLE) AS total_points, count(*) FILTER (position = 1) AS wins,
    CAST(rank() OVER (
        PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST, count(*) FILTER (position = 1) DESC
    ) AS INTEGER) AS rank
"""
DRIVER_STANDINGS = f"""
    SELECT race_year, driver_name, driver_nationality, {STANDING_MEASURES}
    FROM ({RACE_RESULTS}) WHERE race_year IS NOT NULL GROUP BY race_year, driver_name, driver_nationality
"""
CONSTRUCTOR_STANDINGS = f"""
    SELECT race_year, team, {STANDING_MEASURES}
    FROM ({RACE_RESULTS}) WHERE race_year IS NOT NULL GROUP BY race_year, team
"""

CALCULATED_RACE_RESULTS = f"""
    WITH named AS ({RESULTS_WITH_NAMES}),
    unbroken AS (
        SELECT race_id, driver_id, min(file_date) AS inserted_on, max(file_date) AS written_on
        FROM named finish
        WHERE NOT EXISTS (
            SELECT 1 FROM named later
            WHERE later.race_id = finish.race_id AND later.driver_id = finish.driver_id
              AND later.file_date >= finish.file_date AND (later.position IS NULL OR later.position > 10)
        )
        GROUP BY race_id, driver_id
    )
    SELECT inserted.race_year, inserted.team AS team_name, driver_id, inserted.driver_name, race_id, written.position,
           TRY_CAST(trunc(CAST(written.points AS DOUBLE)) AS INTEGER) AS points,
           11 - written.position AS calculated_points, CAST(inserted_on AS TIMESTAMP) AS created_date,
           CAST(nullif(written_on, inserted_on) AS TIMESTAMP) AS updated_date
    FROM unbroken JOIN named inserted USING (race_id, driver_id) JOIN named written USING (race_id, driver_id)
    WHERE inserted.file_date = inserted_on AND written.file_date = written_on
"""

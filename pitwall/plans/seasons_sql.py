"""DuckDB SQL equivalents of the season reports."""

from pitwall.plans import tables_sql as tables

SEASON_SUMMARY = f"""
    SELECT 2020 AS race_year, count(*) AS result_rows, count(race_name) AS named_rows,
           count(DISTINCT race_name) AS race_names, count(DISTINCT race_id) AS races,
           count(DISTINCT driver_id) AS drivers, CAST(sum(points) AS DOUBLE) AS total_points, avg(points) AS avg_points
    FROM ({tables.RACE_RESULTS}) WHERE race_year = 2020
"""

DRIVER_POINTS_RANK = f"""
    SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
           count(DISTINCT race_name) AS number_of_races,
           CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
    FROM ({tables.RACE_RESULTS}) WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name
"""

_TWO_SEASONS_TEMPLATE = """
    WITH standings AS ({}),
    earlier AS (SELECT * EXCLUDE (race_year) FROM standings WHERE race_year = 2018),
    later AS (SELECT * EXCLUDE (race_year) FROM standings WHERE race_year = 2020)
"""
_TWO_DRIVER_SEASONS = _TWO_SEASONS_TEMPLATE.format(tables.DRIVER_STANDINGS)
_MEASURES_2018 = "earlier.total_points AS total_points_2018, earlier.wins AS wins_2018, earlier.rank AS rank_2018"
_MEASURES_2020 = "later.total_points AS total_points_2020, later.wins AS wins_2020, later.rank AS rank_2020"

DRIVER_SEASONS_SIDE_BY_SIDE = f"""
    {_TWO_DRIVER_SEASONS}
    SELECT driver_name, earlier.driver_nationality AS nationality_2018, {_MEASURES_2018},
           later.driver_nationality AS nationality_2020, {_MEASURES_2020}
    FROM earlier FULL JOIN later USING (driver_name)
"""
TEAM_SEASONS_SIDE_BY_SIDE = f"""
    {_TWO_SEASONS_TEMPLATE.format(tables.CONSTRUCTOR_STANDINGS)}
    SELECT team, {_MEASURES_2018}, {_MEASURES_2020} FROM earlier JOIN later USING (team)
"""
RETURNING_DRIVERS = (
    f"{_TWO_DRIVER_SEASONS} SELECT * FROM earlier SEMI JOIN later USING (driver_name)"
)
DEPARTED_DRIVERS = (
    f"{_TWO_DRIVER_SEASONS} SELECT * FROM earlier ANTI JOIN later USING (driver_name)"
)

LINEUP_COMPARISON = f"""
    WITH lineups AS (
        SELECT race_year, team, driver_name, CAST(sum(points) AS DOUBLE) AS total_points
        FROM ({tables.RACE_RESULTS}) GROUP BY ALL
    )
    SELECT team, earlier.driver_name, earlier.total_points, count(*) AS later_drivers,
           count(*) FILTER (later.total_points > earlier.total_points) AS later_drivers_ahead,
           max(later.total_points) AS best_later_points
    FROM lineups earlier JOIN lineups later USING (team)
    WHERE earlier.race_year = 2018 AND later.race_year = 2020 GROUP BY ALL
"""

AFFECTED_SEASON_ROWS = f"""
    SELECT race_id, driver_id, race_year, position, points, file_date
    FROM ({tables.RACE_RESULTS}) WHERE race_year IS NOT NULL
    QUALIFY max(file_date) OVER (PARTITION BY race_year) = (SELECT max(file_date) FROM results)
"""

_TEAM_STANDINGS_TEMPLATE = f"""
    SELECT race_year, team, {tables.STANDING_MEASURES}
    FROM (
        SELECT * FROM delivered WHERE {{}}
        QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id, driver_id)
    )
    WHERE race_year IS NOT NULL GROUP BY race_year, team
"""
STANDINGS_MOVEMENT = f"""
    WITH delivered AS ({tables.DELIVERED_RACE_RESULTS}),
    earlier AS ({_TEAM_STANDINGS_TEMPLATE.format("file_date < (SELECT max(file_date) FROM results)")}),
    later AS ({_TEAM_STANDINGS_TEMPLATE.format("true")})
    SELECT coalesce(earlier.race_year, later.race_year) AS race_year, coalesce(earlier.team, later.team) AS team,
           earlier.total_points AS points_before, earlier.rank AS rank_before,
           later.total_points AS points_after, later.rank AS rank_after
    FROM earlier FULL JOIN later ON earlier.race_year = later.race_year AND earlier.team IS NOT DISTINCT FROM later.team
    WHERE points_before IS DISTINCT FROM points_after OR rank_before IS DISTINCT FROM rank_after
"""

CHAMPIONSHIP_PROGRESSION = f"""
    WITH entered AS (
        SELECT race_year, round, driver_id, points, position
        FROM ({tables.LATEST_RESULTS}) JOIN ({tables.CURRENT_RACES}) USING (race_id)
        WHERE race_year IS NOT NULL AND round IS NOT NULL
    ),
    ranked AS (
        SELECT held.race_year, held.round, driver_id, CAST(sum(points) AS DOUBLE) AS total_points,
               count(*) FILTER (position = 1) AS wins,
               CAST(rank() OVER (
                   PARTITION BY held.race_year, held.round ORDER BY total_points DESC NULLS LAST, wins DESC
               ) AS INTEGER) AS rank
        FROM (SELECT DISTINCT race_year, round FROM entered) held
        JOIN entered ON entered.race_year = held.race_year AND entered.round <= held.round
        GROUP BY held.race_year, held.round, driver_id
    )
    SELECT *, lag(rank) OVER (PARTITION BY race_year, driver_id ORDER BY round) - rank AS places_gained FROM ranked
"""

"""DuckDB SQL reference queries for the dominance reports."""

from pitwall.plans.tables_sql import CALCULATED_RACE_RESULTS

_SCORE_AGGREGATES_SQL = f"""
    count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
    avg(calculated_points) AS avg_points
    FROM ({CALCULATED_RACE_RESULTS})
"""
_RANK_SQL = "CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER)"

DOMINANT_DRIVERS = f"""
    SELECT driver_name, {_SCORE_AGGREGATES_SQL} WHERE race_year >= 2011 AND race_year <= 2020
    GROUP BY ALL HAVING total_races >= 50
"""
DOMINANT_TEAMS = (
    f"SELECT team_name, {_SCORE_AGGREGATES_SQL} GROUP BY ALL HAVING total_races >= 100"
)
DOMINANT_TEAMS_OF_ERA = f"""
    SELECT team_name, {_SCORE_AGGREGATES_SQL} WHERE race_year >= 2014 AND race_year <= 2020
    GROUP BY ALL HAVING total_races >= 100
"""

DRIVER_RANKING = f"""
    SELECT *, {_RANK_SQL} AS driver_rank
    FROM (SELECT driver_name, {_SCORE_AGGREGATES_SQL} GROUP BY ALL HAVING total_races >= 50)
"""
TEAM_RANKING = f"SELECT *, {_RANK_SQL} AS team_rank FROM ({DOMINANT_TEAMS})"

TOP_DRIVER_TREND = f"""
    SELECT race_year, driver_name, {_SCORE_AGGREGATES_SQL}
    SEMI JOIN (FROM ({DRIVER_RANKING}) WHERE driver_rank <= 10) USING (driver_name) GROUP BY ALL
"""
TOP_TEAM_TREND = f"""
    SELECT race_year, team_name, {_SCORE_AGGREGATES_SQL}
    SEMI JOIN (FROM ({TEAM_RANKING}) WHERE team_rank <= 5) USING (team_name) GROUP BY ALL
"""

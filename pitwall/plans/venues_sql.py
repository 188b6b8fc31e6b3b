"""DuckDB SQL for the season calendar reports."""

from pitwall.plans.tables_sql import CURRENT_CIRCUITS, CURRENT_RACES

_CALENDAR = f"""
    WITH season AS (SELECT race_id, circuit_id, name AS race_name, round FROM ({CURRENT_RACES}) WHERE race_year = 2019),
    tracks AS (SELECT circuit_id, name AS circuit_name, location, country FROM ({CURRENT_CIRCUITS}))
"""
_RACE_AND_CIRCUIT_COLUMNS = """
    race_id, circuit_id, tracks.circuit_id IS NOT NULL AS circuit_known, circuit_name, location, country, race_name,
    round
"""

OPENING_RACES = f"SELECT * EXCLUDE (file_date) FROM ({CURRENT_RACES}) WHERE race_year = 2019 AND round <= 5"

CIRCUITS_WITH_RACES = f"""
    {_CALENDAR}
    SELECT circuit_id, race_id, circuit_name, location, country, race_name, round
    FROM tracks LEFT JOIN season USING (circuit_id)
"""
RACES_WITH_CIRCUIT = f"{_CALENDAR} SELECT {_RACE_AND_CIRCUIT_COLUMNS} FROM tracks RIGHT JOIN season USING (circuit_id)"
FULL_CALENDAR = f"{_CALENDAR} SELECT {_RACE_AND_CIRCUIT_COLUMNS} FROM tracks FULL JOIN season USING (circuit_id)"
HOST_CIRCUITS = f"{_CALENDAR} SELECT * FROM tracks SEMI JOIN season USING (circuit_id)"
IDLE_CIRCUITS = f"{_CALENDAR} SELECT * FROM tracks ANTI JOIN season USING (circuit_id)"

VENUE_GRID = f"""
    {_CALENDAR}
    SELECT race_id, track.circuit_id, race_name, track.circuit_name, track.country,
           offered.circuit_id IS NOT DISTINCT FROM track.circuit_id AS is_venue
    FROM (SELECT *, unnest((SELECT list(tracks) FROM tracks)) AS track FROM season) offered
"""

"""DuckDB SQL equivalents of the driver reports."""

from pitwall.plans.tables_sql import CURRENT_DRIVERS

_LIST_ORDER = "ORDER BY nationality NULLS FIRST, dob DESC NULLS LAST, driver_id"

SCOUTED_DRIVERS = f"""
    SELECT driver_id, name, nationality, dob AS date_of_birth FROM ({CURRENT_DRIVERS})
    WHERE CASE nationality WHEN 'British' THEN dob >= DATE '1990-01-01' WHEN 'Indian' THEN true END
"""

DISPLAY_FIELDS = f"""
    SELECT driver_id, driver_ref || '-' || code AS new_driver_ref, name, string_split(name, ' ')[1] AS forename,
           string_split(name, ' ')[2] AS surname, strftime(dob, '%d-%m-%Y') AS dob_text, dob + 1 AS day_after_dob
    FROM ({CURRENT_DRIVERS})
"""

YOUNGEST_DRIVERS = f"SELECT driver_id, name, nationality, dob FROM ({CURRENT_DRIVERS}) QUALIFY dob = max(dob) OVER ()"

AGE_RANK = f"""
    SELECT driver_id, nationality, name, dob,
           CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
    FROM ({CURRENT_DRIVERS})
"""

NUMBERED_LIST = f"""
    SELECT driver_id, row_number() OVER ({_LIST_ORDER}) AS list_position, name, nationality, dob
    FROM ({CURRENT_DRIVERS})
"""

DRIVER_LIST_PREVIEW = f"SELECT driver_id, name, nationality, dob FROM ({CURRENT_DRIVERS}) {_LIST_ORDER} LIMIT 10"

NUMBER_GROUPS = f"""
    SELECT nationality, count(*) AS driver_count, count(*) > 100 AS is_large
    FROM ({CURRENT_DRIVERS}) GROUP BY nationality, number
"""

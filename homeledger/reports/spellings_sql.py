"""Brute-force DuckDB SQL reference implementation of the spelling report, used to verify it in tests."""

from homeledger.plans.normalizing_sql import STANDARDIZED_PENDING_ROWS, STORED_LOCATIONS


def _remap_to_single_byte(name_column: str) -> str:
    """Build SQL that maps a name's characters to single bytes, because DuckDB's levenshtein counts bytes."""
    alphabet = "list_sort(list_distinct(string_split(n.city || s.city, '')))"
    return f"""array_to_string(list_transform(
        regexp_extract_all({name_column}, '(?s).'), lambda letter: chr(list_position({alphabet}, letter))), '')"""


MISSPELT_LOCALITIES = f"""
WITH new_places AS MATERIALIZED (
    SELECT county, city, count(*) AS pending_rows
    FROM ({STANDARDIZED_PENDING_ROWS}) ANTI JOIN ({STORED_LOCATIONS}) USING (county, city) GROUP BY ALL),
measured AS (
    SELECT county, n.city, locality_id AS match_id, s.city AS match_city,
           levenshtein({_remap_to_single_byte("n.city")}, {_remap_to_single_byte("s.city")})::INTEGER AS distance
    FROM new_places n JOIN ({STORED_LOCATIONS}) s USING (county))
SELECT county, city, pending_rows, match_id, match_city, distance
FROM new_places LEFT JOIN (
    SELECT * FROM measured WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY county, city ORDER BY distance, match_id) = 1) USING (county, city)
"""

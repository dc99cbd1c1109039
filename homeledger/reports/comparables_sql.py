"""Brute-force DuckDB SQL reference query for comparables. Tests compare the report output against it."""

COMPARABLES = """
SELECT l.listing_id,
       row_number() OVER (PARTITION BY l.listing_id ORDER BY abs(p.area_m2 - l.area_m2), p.listing_id)::INTEGER
           AS rank,
       p.listing_id AS peer_id, abs(p.area_m2 - l.area_m2) AS area_gap, p.price AS peer_price,
       p.price / p.area_m2 * l.area_m2 AS implied_price
FROM listings l JOIN listings p USING (locality_id, property_type_id, deal_type_id)
WHERE p.listing_id <> l.listing_id AND l.price > 0 AND l.area_m2 > 0 AND p.price > 0 AND p.area_m2 > 0
QUALIFY rank <= 5
"""

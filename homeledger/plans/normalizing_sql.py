"""DuckDB reference queries that define the expected output of the load jobs in tests.

Newly generated ids are only required to be unique, so columns that hold them are excluded.
"""

from homeledger.plans.landing_sql import (
    PROPERTY_CLASS,
    STANDARD_FLOOR,
    standardize_location,
)

NAMED_LISTINGS = """
SELECT l.* EXCLUDE (layout), county, city,
    (SELECT name FROM lookups WHERE member_id = property_type_id AND dimension = 'property_type') AS property_type,
    (SELECT name FROM lookups WHERE member_id = deal_type_id AND dimension = 'deal_type') AS deal_type,
    (SELECT name FROM lookups WHERE member_id = build_period_id AND dimension = 'build_period') AS build_period,
    (SELECT name FROM lookups WHERE member_id = layout_id AND dimension = 'layout') AS layout
FROM listings l LEFT JOIN localities USING (locality_id) LEFT JOIN counties USING (county_id)
"""

STANDARDIZED_PENDING_ROWS = f"""
SELECT * REPLACE ({standardize_location("county")} AS county, {standardize_location("city")} AS city, {STANDARD_FLOOR} AS floor,
                  CASE WHEN property_type IS NOT NULL THEN {PROPERTY_CLASS} END AS property_type)
FROM raw_listings WHERE NOT processed
"""

STORED_LOCATIONS = "SELECT county, city, locality_id FROM localities LEFT JOIN counties USING (county_id)"

LOADED_COUNTIES = f"""
SELECT county, county_id AS stored_id, county_id IS NULL AS is_new
FROM counties FULL JOIN (SELECT DISTINCT county FROM ({STANDARDIZED_PENDING_ROWS})) USING (county)
"""

LOADED_LOCALITIES = f"""
SELECT county, city, locality_id AS stored_id, locality_id IS NULL AS is_new
FROM ({STORED_LOCATIONS}) FULL JOIN (SELECT DISTINCT county, city FROM ({STANDARDIZED_PENDING_ROWS})) USING (county, city)
"""

LOADED_LOOKUPS = f"""
SELECT dimension, name, member_id AS stored_id, member_id IS NULL AS is_new
FROM lookups FULL JOIN (
    SELECT DISTINCT unnest(['property_type', 'deal_type', 'build_period', 'layout']) AS dimension,
                    unnest([property_type, deal_type, build_period, layout]) AS name
    FROM ({STANDARDIZED_PENDING_ROWS})) USING (dimension, name)
WHERE name IS NOT NULL
"""

ADDED_LISTINGS = f"""
SELECT fingerprint,
    (SELECT min(locality_id) FROM ({STORED_LOCATIONS}) s WHERE s.county = p.county AND s.city = p.city)
        AS stored_locality_id,
    county, city,
    coalesce(property_type, (SELECT name FROM ({LOADED_LOOKUPS})
                             WHERE dimension = 'property_type' AND name = 'Altele')) AS property_type,
    deal_type, build_period, layout, area_m2, floor, build_year, price, scraped_on AS published_on
FROM ({STANDARDIZED_PENDING_ROWS}) p ANTI JOIN listings USING (fingerprint)
"""

OPENED_HISTORY = """
SELECT fingerprint, listing_id AS stored_id, coalesce(l.price, r.price) AS price, 'activ' AS status,
       coalesce(published_on, scraped_on) AS valid_from, NULL::DATE AS valid_to
FROM raw_listings r LEFT JOIN listings l USING (fingerprint)
WHERE NOT processed AND NOT EXISTS (SELECT 1 FROM listing_history h WHERE h.listing_id = l.listing_id)
"""

ADDED_IMAGES = """
SELECT * FROM (
    SELECT fingerprint, listing_id AS stored_id,
           (generate_subscripts(string_split(image_urls, ';'), 1) - 1)::INTEGER AS position,
           unnest(string_split(image_urls, ';')) AS image_url
    FROM raw_listings LEFT JOIN listings USING (fingerprint) WHERE NOT processed AND image_urls <> '') piece
WHERE NOT EXISTS (SELECT 1 FROM listing_images i WHERE i.listing_id = stored_id AND i.image_url = piece.image_url)
"""

NORMALIZED_LISTINGS = f"""
WITH history AS MATERIALIZED ({OPENED_HISTORY}), images AS MATERIALIZED ({ADDED_IMAGES}),
every_listing AS (
    SELECT listing_id AS stored_id, * FROM ({NAMED_LISTINGS}) UNION ALL BY NAME SELECT * FROM ({ADDED_LISTINGS}))
SELECT stored_id, fingerprint, county, city, property_type, deal_type, build_period, layout, floor, price,
    published_on,
    (SELECT count(*) FROM listing_history WHERE listing_id = l.stored_id)
        + (SELECT count(*) FROM history h
           WHERE h.fingerprint = l.fingerprint AND h.stored_id IS NOT DISTINCT FROM l.stored_id) AS history_rows,
    (SELECT count(*) FROM listing_images WHERE listing_id = l.stored_id)
        + (SELECT count(*) FROM images i
           WHERE i.fingerprint = l.fingerprint AND i.stored_id IS NOT DISTINCT FROM l.stored_id) AS image_rows,
    (SELECT true FROM raw_listings r WHERE r.fingerprint = l.fingerprint) AS processed
FROM every_listing l
"""

PROCESSED_FLAGS = """
SELECT fingerprint, NOT processed AS was_pending,
       processed OR EXISTS (SELECT 1 FROM listings l WHERE l.fingerprint = r.fingerprint) AS processed
FROM raw_listings r
"""

"""DuckDB SQL reference query for home consolidation. Tests compare job output against it."""

from homeledger.reports.photos_sql import HOME_CLUSTERS

_COALESCED_COLUMNS = ", ".join(
    f"first({name} ORDER BY rank) FILTER ({name} IS NOT NULL) AS {name}"
    for name in (
        "locality_id",
        "property_type_id",
        "area_m2",
        "floor",
        "build_year",
        "layout",
    )
)

CONSOLIDATED_HOMES = f"""
WITH members AS MATERIALIZED (
    SELECT l.*, cluster_id AS home_id, platform,
           listing_id NOT IN (SELECT listing_id FROM listing_history WHERE status = 'inactiv') AS is_live
    FROM listings l JOIN ({HOME_CLUSTERS}) USING (listing_id) LEFT JOIN raw_listings USING (fingerprint)),
days AS (
    SELECT DISTINCT home_id, unnest(range(valid_from - DATE '1970-01-01', coalesce(
        valid_to, (SELECT max(greatest(valid_from, valid_to)) FROM listing_history)) - DATE '1970-01-01'))
    FROM listing_history JOIN members USING (listing_id))
SELECT home_id, count(*) AS listings, count(*) FILTER (is_live) AS live_listings,
       list_sort(list_distinct(list(platform))) AS platforms, first(listing_id ORDER BY rank) AS main_listing_id,
       first(price ORDER BY rank) AS price, first(deal_type_id ORDER BY rank) AS deal_type_id, {_COALESCED_COLUMNS},
       min(published_on) AS first_published_on, (SELECT count(*) FROM days WHERE home_id = m.home_id) AS days_on_offer
FROM (SELECT *, row_number() OVER (ORDER BY is_live DESC, published_on DESC NULLS LAST, listing_id DESC) AS rank
      FROM members) m
GROUP BY home_id
"""

"""DuckDB SQL reference queries for the repair jobs. Tests compare the job output against them."""

from homeledger.reports.audits_sql import DANGLING_MEMBER, HISTORY_PROBLEMS

REPAIRED_HISTORY = f"""
WITH remaining AS (
    SELECT *, max(valid_from) OVER (PARTITION BY listing_id ORDER BY history_id) AS starts_on
    FROM listing_history h
    WHERE listing_id IN (SELECT listing_id FROM ({HISTORY_PROBLEMS})) AND NOT EXISTS (
        FROM listing_history WHERE listing_id = h.listing_id AND history_id < h.history_id AND status = 'inactiv')),
mended AS (
    SELECT history_id, lead(starts_on) OVER (PARTITION BY listing_id ORDER BY history_id) AS ends_on, struct_pack(
        price := if(ends_on IS NULL, coalesce(l.price, r.price), r.price),
        status := if(ends_on IS NULL, status, 'modificat'),
        valid_from := starts_on,
        valid_to := coalesce(ends_on, if(status <> 'activ', greatest(valid_to, starts_on), NULL))) AS period
    FROM remaining r LEFT JOIN listings l USING (listing_id))
SELECT history_id, listing_id, unnest(coalesce(period, stored)),
       CASE WHEN period IS NULL THEN if(listing_id IN (SELECT listing_id FROM remaining), 'removed', 'none')
            ELSE if(period::VARCHAR = stored::VARCHAR, 'none', 'repaired') END AS change
FROM (SELECT *, struct_pack(price, status, valid_from, valid_to) AS stored FROM listing_history)
LEFT JOIN mended USING (history_id)
"""

WAREHOUSE_REPAIRS = f"""
WITH places AS (
    SELECT locality_id, min(locality_id) OVER (PARTITION BY county_id, city) AS place_id
    FROM localities SEMI JOIN counties USING (county_id)),
placed AS (
    SELECT *, listing_id IN (SELECT listing_id FROM listing_history) AS has_history
    FROM listings JOIN places USING (locality_id)),
ranked AS (
    SELECT *, if(fingerprint IS NULL, listing_id,
                 first_value(listing_id) OVER (PARTITION BY fingerprint ORDER BY has_history DESC, listing_id)) AS best
    FROM placed),
kept AS (FROM ranked WHERE listing_id = best)
SELECT 'localities' AS table_name, locality_id::VARCHAR AS row_key, 'orphan' AS action, NULL::BIGINT AS kept_id
FROM localities ANTI JOIN places USING (locality_id)
UNION ALL SELECT 'localities', locality_id, 'duplicate', place_id FROM places WHERE locality_id <> place_id
UNION ALL SELECT 'listings', listing_id, 'relinked', place_id FROM placed WHERE locality_id <> place_id
UNION ALL SELECT 'listings', listing_id, 'orphan', NULL FROM listings ANTI JOIN placed USING (listing_id)
UNION ALL SELECT 'listings', listing_id, 'duplicate', best FROM ranked WHERE listing_id <> best
UNION ALL SELECT 'listings', listing_id, 'cleared', NULL FROM kept t WHERE {DANGLING_MEMBER}
UNION ALL SELECT 'listing_history', history_id, 'orphan', NULL FROM listing_history ANTI JOIN kept USING (listing_id)
UNION ALL SELECT 'listing_images', image_id, 'orphan', NULL FROM listing_images ANTI JOIN kept USING (listing_id)
UNION ALL SELECT 'raw_listings', fingerprint, 'requeued', NULL
FROM raw_listings ANTI JOIN (FROM kept WHERE has_history) USING (fingerprint) WHERE processed
"""

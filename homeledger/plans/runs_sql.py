"""DuckDB SQL reference query for the load job. Tests compare the job output against it."""

from homeledger.plans.landing_sql import LANDING_TABLE

CANDIDATES_AFTER_LOAD = f"""
SELECT listing_id AS stored_id, fingerprint, url, platform, coalesce(l.price, r.price) AS price
FROM ({LANDING_TABLE}) r LEFT JOIN listings l USING (fingerprint)
WHERE url IS NOT NULL AND (listing_id IS NOT NULL OR NOT processed)
  AND NOT EXISTS (FROM listing_history h WHERE h.listing_id = l.listing_id AND status = 'inactiv')
"""

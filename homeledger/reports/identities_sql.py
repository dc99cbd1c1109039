"""DuckDB reference queries used to test the identity reports."""

from homeledger.plans.landing_sql import IDENTITY, VALID_RECORDS, identity_form

FINGERPRINT_COLLISIONS = f"""
SELECT fingerprint, count(*) AS records, count(DISTINCT url) AS urls, count(DISTINCT platform) AS platforms,
       min(price) AS min_price, max(price) AS max_price,
       first(url ORDER BY scraped_on, feed_id, record_id) AS first_url,
       first(price ORDER BY scraped_on, feed_id, record_id) AS first_price
FROM ({VALID_RECORDS}) GROUP BY 1 HAVING urls > 1
"""

PORTAL_OVERLAP = f"""
WITH offers AS MATERIALIZED (
    SELECT platform, fingerprint, last(price ORDER BY scraped_on, record_id) AS price
    FROM ({VALID_RECORDS}) GROUP BY ALL),
sizes AS (SELECT platform, count(*) AS homes FROM offers GROUP BY 1)
SELECT a.platform AS platform_1, b.platform AS platform_2, a.homes AS homes_1, b.homes AS homes_2,
       count(y.price) AS shared, shared / (a.homes + b.homes - shared) AS jaccard,
       count(*) FILTER (x.price < y.price) AS cheaper_1, count(*) FILTER (y.price < x.price) AS cheaper_2
FROM sizes a JOIN sizes b ON a.platform < b.platform JOIN offers x ON x.platform = a.platform
LEFT JOIN offers y ON y.platform = b.platform AND y.fingerprint = x.fingerprint
GROUP BY 1, 2, 3, 4
"""

RELISTED_HOMES = f"""
SELECT listing_id, record_id, gone_on, s.scraped_on AS back_on, (s.scraped_on - gone_on)::INTEGER AS days_away,
       l.price AS old_price, s.price AS new_price, coalesce(s.url = r.url, false) AS same_url
FROM listings l
JOIN (SELECT listing_id, max(valid_to) AS gone_on FROM listing_history WHERE status = 'inactiv' GROUP BY 1)
    USING (listing_id)
JOIN ({VALID_RECORDS}) s USING (fingerprint) LEFT JOIN raw_listings r USING (fingerprint)
WHERE s.scraped_on > gone_on
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY s.scraped_on, feed_id, record_id) = 1
"""

_CHANGED_FIELDS = ", ".join(
    f"if({identity_form(name)} <> lag({identity_form(name)}) OVER ad, '{name}', NULL)"
    for name in IDENTITY
)

AD_EDITS = f"""
SELECT fingerprint, url, lag(fingerprint) OVER ad AS previous_fingerprint,
       (scraped_on - lag(scraped_on) OVER ad)::INTEGER AS days_between, lag(price) OVER ad AS old_price,
       price AS new_price, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM raw_listings WHERE url IS NOT NULL
WINDOW ad AS (PARTITION BY url ORDER BY scraped_on, fingerprint)
QUALIFY previous_fingerprint IS NOT NULL
"""

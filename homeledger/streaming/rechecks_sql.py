"""DuckDB reference queries for the observation streams. Tests compare the final streaming output against them."""

from homeledger.plans.refreshing_sql import (
    RECHECK_CANDIDATES,
    REPLAYED_CHANGES,
    REPLAYED_HISTORY,
)

HISTORY_WITH_PRICES = f"""
SELECT h.*, coalesce(last_price, l.price) AS listing_price
FROM ({REPLAYED_HISTORY}) h LEFT JOIN listings l USING (listing_id)
LEFT JOIN (SELECT listing_id, arg_max(price, day) AS last_price FROM ({REPLAYED_CHANGES}) GROUP BY 1)
    USING (listing_id)
"""

URL_STATUS = """
SELECT url, count(DISTINCT check_id) AS checks, min(checked_at) AS first_checked_at,
       max(checked_at) AS last_checked_at,
       last(CASE WHEN observed_price IS NULL THEN if(fetch_error IS NULL, 'gone', 'error')
                 ELSE if(observed_price = 0, 'unpriced', 'priced') END ORDER BY checked_at, check_id) AS state,
       last(observed_price ORDER BY checked_at, check_id) FILTER (observed_price <> 0) AS last_price
FROM observations GROUP BY url
"""

PRICE_DROP_ALERTS = f"""
SELECT DISTINCT listing_id, observed_price, url, price AS stored_price, 1 - observed_price / price AS drop_share
FROM ({RECHECK_CANDIDATES}) JOIN observations USING (url)
WHERE observed_price > 0 AND observed_price::HUGEINT * 100 <= price::HUGEINT * 95
"""

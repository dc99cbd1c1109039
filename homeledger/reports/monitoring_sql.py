"""DuckDB reference queries used to test the monitoring reports."""

from homeledger.plans.refreshing_sql import REPLAYED_CHANGES

_FIELDS = (
    "county city area_m2 floor build_period build_year layout rooms price deal_type property_type image_urls"
).split()

FIELD_COMPLETENESS = f"""
WITH counts AS (
    SELECT feed_id, scraped_on, field, count(*) AS records, count(nullif(value, '')) AS filled
    FROM (SELECT feed_id, scraped_on, unnest({_FIELDS}) AS field,
                 unnest([{", ".join(f"{name}::VARCHAR" for name in _FIELDS)}]) AS value
          FROM (SELECT DISTINCT * FROM scraped_listings))
    GROUP BY ALL)
SELECT c.*, sum(b.filled) / sum(b.records) AS baseline_share,
       coalesce(2 * c.filled * sum(b.records) < c.records * sum(b.filled), false) AS alarm
FROM counts c LEFT JOIN counts b
    ON b.feed_id = c.feed_id AND b.field = c.field AND c.scraped_on - b.scraped_on BETWEEN 1 AND 7
GROUP BY c.feed_id, c.scraped_on, c.field, c.records, c.filled
"""

EXACT_RECHECK_COVERAGE = """
SELECT day, count(DISTINCT url) FILTER (checked_at::DATE = day) AS urls_day, count(DISTINCT url) AS urls_week,
       count(DISTINCT url) FILTER (observed_price IS NOT NULL) AS live_urls_week
FROM (SELECT DISTINCT checked_at::DATE AS day FROM observations)
JOIN observations ON checked_at::DATE BETWEEN day - 6 AND day
GROUP BY day
"""

RECONCILED_PRICES = """
SELECT record_id, price, check_id, observed_price, (scraped_on - day)::INTEGER AS age_days,
       price - observed_price AS price_gap
FROM (SELECT DISTINCT * FROM scraped_listings WHERE price > 0) r
LEFT JOIN (
    SELECT *, checked_at::DATE AS day FROM observations WHERE observed_price > 0
    QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY checked_at DESC, check_id DESC) = 1) o
    ON o.url = r.url AND day <= scraped_on
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY day DESC) = 1
"""

FALSE_DEACTIVATIONS = f"""
SELECT listing_id, url, day AS closed_on, c.fetch_error, min(checked_at) AS alive_at,
       count(DISTINCT check_id) AS alive_checks
FROM ({REPLAYED_CHANGES}) c JOIN observations USING (url)
WHERE action = 'deactivate' AND observed_price IS NOT NULL AND checked_at::DATE > day
GROUP BY ALL
"""

"""DuckDB reference queries that define the expected output of the refresh jobs in tests."""

RECHECK_CANDIDATES = """
SELECT listing_id, url, platform, l.price,
    (SELECT max(history_id) FROM listing_history h WHERE h.listing_id = l.listing_id AND status = 'activ')
        AS active_history_id
FROM listings l JOIN raw_listings USING (fingerprint)
WHERE url IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listing_history WHERE status = 'inactiv')
"""

_ACTIONS = f"""
SELECT *, price AS old_price, (SELECT max(checked_at)::DATE FROM observations) AS run_date, CASE
    WHEN check_id IS NULL THEN 'unchecked'
    WHEN observed_price IS NULL AND active_history_id IS NOT NULL THEN 'deactivate'
    WHEN observed_price IS NULL THEN 'keep'
    WHEN observed_price NOT IN (0, price) THEN 'reprice'
    WHEN active_history_id IS NULL THEN 'reopen'
    ELSE 'keep' END AS action
FROM ({RECHECK_CANDIDATES}) LEFT JOIN (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, check_id DESC) = 1) USING (url)
"""

CLASSIFIED_CHANGES = (
    f"SELECT listing_id, check_id, old_price, observed_price, action FROM ({_ACTIONS})"
)

REFRESH_COUNTS = f"""
SELECT coalesce(platform, 'unknown') AS platform, count(*) AS candidates, count(check_id) AS checked,
       count(*) FILTER (action = 'reprice') AS repriced, count(*) FILTER (action = 'deactivate') AS deactivated,
       count(*) FILTER (action = 'reopen') AS reopened, count(*) FILTER (action = 'keep') AS kept,
       count(*) FILTER (action = 'reprice' AND observed_price < old_price) AS price_drops
FROM ({_ACTIONS}) GROUP BY 1
"""

MERGED_HISTORY = f"""
WITH actions AS ({_ACTIONS}),
merged AS (
    SELECT history_id, h.listing_id, h.price,
           CASE action WHEN 'deactivate' THEN 'inactiv' WHEN 'reprice' THEN 'modificat' ELSE status END AS status,
           valid_from, coalesce(run_date, valid_to) AS valid_to, if(action IS NULL, 'none', 'closed') AS change
    FROM listing_history h
    LEFT JOIN actions ON active_history_id = history_id AND action IN ('deactivate', 'reprice')
    UNION ALL
    SELECT NULL, listing_id, if(action = 'reprice', observed_price, price), 'activ', run_date, NULL, 'added'
    FROM actions WHERE action IN ('reprice', 'reopen'))
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY history_id NULLS LAST)::INTEGER AS version,
       price, status, valid_from, valid_to, change
FROM merged
"""

UPDATED_PRICES = f"""
SELECT listing_id, l.price AS old_price, coalesce(observed_price, l.price) AS price,
       observed_price IS NOT NULL AS changed, r.price AS first_price
FROM listings l LEFT JOIN raw_listings r USING (fingerprint)
LEFT JOIN (SELECT listing_id, observed_price FROM ({_ACTIONS}) WHERE action = 'reprice') USING (listing_id)
"""

# Simulate consecutive daily refreshes with a recursive CTE over each listing's observation dates.
REPLAYED_CHANGES = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY day) AS step FROM (
        SELECT *, checked_at::DATE AS day FROM observations
        QUALIFY row_number() OVER (PARTITION BY url, day ORDER BY checked_at DESC, check_id DESC) = 1)),
states AS (
    SELECT listing_id, url, active_history_id, 0::BIGINT AS step, NULL::DATE AS day, NULL::VARCHAR AS fetch_error,
           price, active_history_id IS NOT NULL AS is_active, NULL::VARCHAR AS action
    FROM ({RECHECK_CANDIDATES})
    UNION ALL
    SELECT listing_id, s.url, active_history_id, d.step, d.day, d.fetch_error,
           coalesce(nullif(observed_price, 0), price), observed_price IS NOT NULL,
           CASE WHEN observed_price IS NULL THEN if(is_active, 'deactivate', NULL)
                WHEN observed_price NOT IN (0, price) THEN 'reprice' WHEN NOT is_active THEN 'reopen' END
    FROM states s JOIN days d ON d.url = s.url AND d.step = s.step + 1
    WHERE s.action IS DISTINCT FROM 'deactivate')
SELECT * FROM states WHERE action IS NOT NULL
"""

REPLAYED_HISTORY = f"""
WITH changes AS MATERIALIZED (
    SELECT *, CASE action WHEN 'deactivate' THEN 'inactiv' WHEN 'reprice' THEN 'modificat' END AS leaves,
           row_number() OVER (PARTITION BY listing_id ORDER BY day) AS number
    FROM ({REPLAYED_CHANGES})),
replayed AS (
    SELECT 0 AS added, history_id, h.listing_id, h.price, coalesce(leaves, status) AS status, valid_from,
           coalesce(day, valid_to) AS valid_to
    FROM listing_history h LEFT JOIN changes ON active_history_id = history_id AND number = 1
    UNION ALL
    SELECT c.number, NULL, c.listing_id, c.price, coalesce(n.leaves, 'activ'), c.day, n.day
    FROM changes c LEFT JOIN changes n ON n.listing_id = c.listing_id AND n.number = c.number + 1
    WHERE c.action <> 'deactivate')
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY added, history_id)::INTEGER AS version,
       price, status, valid_from, valid_to
FROM replayed
"""

"""DuckDB reference query for the search gaps report. Expects a ``sightings`` table of the links on each search page."""

SEARCH_GAPS = """
WITH polls AS (
    SELECT fetch_id, feed_id, fetched_at, lag(fetched_at) OVER in_order AS previous_at,
           lag(fetch_id) OVER in_order AS previous_id, count(*) OVER (PARTITION BY feed_id) AS polls
    FROM (SELECT DISTINCT fetch_id, feed_id, fetched_at FROM sightings)
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY fetched_at, fetch_id)
), links AS (
    SELECT fetch_id, url, count(*) OVER (PARTITION BY feed_id, url) AS shown,
           lag(fetch_id) OVER (PARTITION BY feed_id, url ORDER BY fetched_at, fetch_id) AS last_shown_in
    FROM (SELECT DISTINCT * FROM sightings)
)
SELECT fetch_id, feed_id, fetched_at, previous_at, count(*) AS links,
       count(*) FILTER (last_shown_in IS NULL) AS new_links,
       count(*) FILTER (last_shown_in = previous_id AND NOT (shown >= 10 AND 2 * shown > polls)) AS shared_links,
       previous_at IS NOT NULL AND shared_links = 0 AS gap
FROM polls JOIN links USING (fetch_id) GROUP BY fetch_id, feed_id, fetched_at, previous_at
"""

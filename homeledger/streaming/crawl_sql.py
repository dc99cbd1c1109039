"""DuckDB reference query for the final hourly fetch counts. Tests compare the streaming output against it."""

FETCH_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, coalesce(platform, 'unknown') AS platform, kind,
       count(*) AS fetches, count(fetch_error) AS failed,
       count(*) FILTER (fetch_error IS NULL AND coalesce(html, '') = '') AS empty,
       count(*) FILTER (final_url <> url) AS redirected, count(fetch_error) / count(*) AS failed_share
FROM (SELECT DISTINCT * FROM fetched_pages) LEFT JOIN feeds USING (feed_id)
GROUP BY 1, 2, 3
"""

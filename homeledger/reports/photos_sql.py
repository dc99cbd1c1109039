"""DuckDB reference queries used to test the photo reports."""

_PHOTOS = """
SELECT DISTINCT listing_id, image_url FROM listing_images WHERE image_url <> ''
QUALIFY count(DISTINCT listing_id) OVER (PARTITION BY image_url) <= 10
"""

FREQUENT_IMAGES = """
SELECT image_url, count(*) AS uses FROM listing_images WHERE image_url <> '' GROUP BY 1
HAVING uses >= greatest(5, (SELECT count(*) FROM listing_images WHERE image_url <> '') / 1000)
"""

SHARED_PHOTO_PAIRS = f"""
WITH photos AS (SELECT *, count(*) OVER (PARTITION BY listing_id) AS owned FROM ({_PHOTOS}))
SELECT a.listing_id AS listing_1, b.listing_id AS listing_2, count(*) AS shared,
       count(*) / (min(a.owned) + min(b.owned) - count(*)) AS jaccard
FROM photos a JOIN photos b USING (image_url) WHERE a.listing_id < b.listing_id GROUP BY 1, 2
"""

HOME_CLUSTERS = f"""
WITH RECURSIVE traits AS (
    SELECT listing_id, 'f' || fingerprint AS trait FROM listings
    UNION ALL SELECT listing_id, 'u' || url FROM listings JOIN raw_listings USING (fingerprint)
    UNION ALL SELECT listing_id, 'p' || image_url FROM listings JOIN ({_PHOTOS}) USING (listing_id)),
links AS MATERIALIZED (
    SELECT DISTINCT a.listing_id AS one, b.listing_id AS other FROM traits a JOIN traits b USING (trait)),
reach AS (
    SELECT listing_id, listing_id AS member FROM listings
    UNION SELECT listing_id, other FROM reach JOIN links ON one = member)
SELECT listing_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""

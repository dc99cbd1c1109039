"""DuckDB SQL reference query for the export. Tests compare job output against it."""

from homeledger.plans.normalizing_sql import NAMED_LISTINGS

WIDE_LISTINGS = f"""
SELECT listing_id, l.county, l.city, l.property_type, l.deal_type, l.build_period, l.layout, l.area_m2, l.floor,
       l.price, published_on, url, platform, rooms, first_price, status, coalesce(images, []) AS images
FROM ({NAMED_LISTINGS}) l
LEFT JOIN raw_listings USING (fingerprint)
LEFT JOIN (SELECT listing_id, arg_min(price, history_id) AS first_price, arg_max(status, history_id) AS status
           FROM listing_history GROUP BY 1) USING (listing_id)
LEFT JOIN (SELECT listing_id, list(image_url ORDER BY position NULLS LAST, image_id) AS images
           FROM listing_images GROUP BY 1) USING (listing_id)
"""

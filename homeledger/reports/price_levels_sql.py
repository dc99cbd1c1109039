"""DuckDB SQL reference implementations of the price reports, used to verify them in tests."""

from homeledger.plans.normalizing_sql import NAMED_LISTINGS

MARKET_LISTINGS = f"""
SELECT * REPLACE (coalesce(county, 'unknown') AS county, coalesce(city, 'unknown') AS city,
    coalesce(property_type, 'unknown') AS property_type, coalesce(deal_type, 'unknown') AS deal_type)
FROM ({NAMED_LISTINGS})
"""

UNIT_PRICES = f"SELECT *, price / area_m2 AS unit_price FROM ({MARKET_LISTINGS}) WHERE price > 0 AND area_m2 > 0"

MARKET_SUMMARY = f"""
SELECT ['county_type', 'county', 'type', 'total'][grouping(l.county, l.property_type) + 1] AS level, deal_type,
       coalesce(l.county, 'all') AS county, coalesce(l.property_type, 'all') AS property_type,
       count(*) AS listings,
       count(*) FILTER (listing_id IN (SELECT listing_id FROM listing_history WHERE status = 'activ'))
           AS active_listings,
       min(price) AS min_price, median(price::DOUBLE) AS median_price, max(price) AS max_price
FROM ({MARKET_LISTINGS}) l GROUP BY deal_type, CUBE (l.county, l.property_type)
"""

LOCALITY_PRICE_LEVELS = f"""
SELECT locality_id, property_type, deal_type, county, city, count(*) AS listings,
       quantile_cont(unit_price, 0.25) AS p25, median(unit_price) AS p50, quantile_cont(unit_price, 0.75) AS p75,
       median(unit_price) / min(county_median) AS county_ratio
FROM (SELECT *, median(unit_price) OVER (PARTITION BY county, property_type, deal_type) AS county_median
      FROM ({UNIT_PRICES}))
GROUP BY ALL
"""

MONTHLY_PRICE_TREND = f"""
WITH months AS (
    SELECT county, property_type, deal_type, date_trunc('month', published_on)::DATE AS month,
           count(*) AS listings, median(coalesce(first_price, price) / area_m2) AS median_unit_price
    FROM ({MARKET_LISTINGS})
    LEFT JOIN (SELECT listing_id, arg_min(price, history_id) AS first_price FROM listing_history GROUP BY 1)
        USING (listing_id)
    WHERE published_on IS NOT NULL AND area_m2 > 0 AND coalesce(first_price, price) > 0
    GROUP BY ALL)
SELECT m.*, m.median_unit_price / p.median_unit_price AS month_ratio
FROM months m LEFT JOIN months p
    ON (p.county, p.property_type, p.deal_type) = (m.county, m.property_type, m.deal_type)
    AND p.month = m.month - INTERVAL 1 MONTH
"""

RENTAL_YIELDS = f"""
SELECT locality_id, property_type,
       count(*) FILTER (deal_type = 'vanzare') AS sale_listings,
       count(*) FILTER (deal_type = 'inchiriere') AS rent_listings,
       median(unit_price) FILTER (deal_type = 'vanzare') AS sale_unit_price,
       median(unit_price) FILTER (deal_type = 'inchiriere') AS rent_unit_price,
       12 * rent_unit_price / sale_unit_price AS gross_yield
FROM ({UNIT_PRICES}) GROUP BY 1, 2 HAVING sale_listings > 0 AND rent_listings > 0
"""

PRICE_OUTLIERS = f"""
SELECT listing_id, county, property_type, deal_type, unit_price, median(unit_price) OVER market AS market_median,
       if(unit_price > market_median, 'high', 'low') AS side
FROM ({UNIT_PRICES})
WINDOW market AS (PARTITION BY county, property_type, deal_type)
QUALIFY count(*) OVER market >= 5 AND (unit_price > 3 * market_median OR unit_price < market_median / 3)
"""

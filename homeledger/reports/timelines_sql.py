"""DuckDB SQL reference implementations of the listing history reports, used to verify them in tests."""

from homeledger.reports.price_levels_sql import MARKET_LISTINGS

_CALENDAR = """
SELECT unnest(generate_series(min(valid_from), max(valid_from), INTERVAL 1 DAY))::DATE AS day FROM listing_history
"""

_COVERS_DAY = "valid_from <= day AND day < coalesce(valid_to, 'infinity'::DATE)"

PRICE_MOVES = """
SELECT history_id, listing_id, row_number() OVER timeline::INTEGER AS move_number, valid_from AS changed_on,
       old_price, price AS new_price, if(price < old_price, 'drop', 'rise') AS direction,
       CASE WHEN old_price > 0 THEN price / old_price END AS price_ratio,
       (valid_from - coalesce(lag(valid_from) OVER timeline, first_day))::INTEGER AS days_at_old_price
FROM (SELECT *, lag(price) OVER rows_by_id AS old_price, first(valid_from) OVER rows_by_id AS first_day
      FROM listing_history WINDOW rows_by_id AS (PARTITION BY listing_id ORDER BY history_id))
WHERE price <> old_price
WINDOW timeline AS (PARTITION BY listing_id ORDER BY history_id)
"""

TOP_PRICE_DROPS = f"""
SELECT county, deal_type,
       row_number() OVER (PARTITION BY county, deal_type
                          ORDER BY (first_price - current_price) / first_price DESC, listing_id)::INTEGER AS rank,
       listing_id, first_price, current_price, (first_price - current_price) / first_price AS drop_share
FROM ({MARKET_LISTINGS}) JOIN (
    SELECT listing_id, arg_min(price, history_id) AS first_price, arg_max(price, history_id) AS current_price
    FROM listing_history GROUP BY 1 HAVING arg_max(status, history_id) = 'activ') USING (listing_id)
WHERE current_price > 0 AND current_price < first_price
QUALIFY rank <= 10
"""

MONTH_END_SNAPSHOTS = f"""
SELECT day AS snapshot_on, listing_id, history_id, price, (day - first_day)::INTEGER AS days_listed
FROM (SELECT * FROM ({_CALENDAR}) WHERE day = last_day(day))
JOIN (SELECT *, min(valid_from) OVER (PARTITION BY listing_id) AS first_day FROM listing_history) ON {_COVERS_DAY}
QUALIFY history_id = max(history_id) OVER (PARTITION BY day, listing_id)
"""

DAILY_INVENTORY = f"""
WITH offers AS MATERIALIZED (
    SELECT DISTINCT listing_id, day, true AS today FROM ({_CALENDAR}) JOIN listing_history ON {_COVERS_DAY})
SELECT day, county, deal_type, count(today) AS on_offer, count(*) - count(yesterday) AS entered,
       count(*) - count(today) AS exited
FROM offers FULL JOIN (SELECT listing_id, day + 1 AS day, true AS yesterday FROM offers) USING (listing_id, day)
JOIN ({MARKET_LISTINGS}) USING (listing_id)
WHERE day <= (SELECT max(valid_from) FROM listing_history)
GROUP BY ALL
"""

TIME_ON_MARKET = f"""
WITH spells AS (
    SELECT deal_type, property_type, gone_on IS NOT NULL AS exited, greatest(0,
        coalesce(gone_on, (SELECT greatest(max(valid_from), max(valid_to)) FROM listing_history)) - first_day) AS days
    FROM ({MARKET_LISTINGS}) JOIN (
        SELECT listing_id, min(valid_from) AS first_day, min(valid_to) FILTER (status = 'inactiv') AS gone_on
        FROM listing_history GROUP BY 1) USING (listing_id)),
steps AS (
    SELECT *, (SELECT count(*) FROM spells s WHERE s.deal_type = e.deal_type
               AND s.property_type = e.property_type AND s.days >= e.days) AS at_risk
    FROM (SELECT deal_type, property_type, days, count(*) AS exits FROM spells WHERE exited GROUP BY ALL) e)
SELECT deal_type, property_type, days::INTEGER AS days, at_risk, exits,
       product(1 - exits / at_risk) OVER (PARTITION BY deal_type, property_type ORDER BY days) AS survival
FROM steps
"""

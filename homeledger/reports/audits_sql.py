"""DuckDB SQL reference queries for the audits. Tests compare the report output against them."""

HISTORY_PROBLEMS = """
SELECT history_id, problem, listing_id FROM (
    SELECT history_id, listing_id, unnest(problems) AS problem FROM (
        SELECT history_id, listing_id, [
            if(valid_to < valid_from, 'reversed', NULL),
            if(row_number() OVER earlier > 1 AND coalesce(lag(valid_to) OVER earlier > valid_from, true),
               'overlap', NULL),
            if(lag(valid_to) OVER earlier < valid_from, 'gap', NULL),
            if(status <> 'activ' AND valid_to IS NULL, 'unclosed', NULL),
            if(status = 'activ' AND history_id < max(history_id) FILTER (status = 'activ') OVER listing,
               'extra_active', NULL),
            if(history_id > min(history_id) FILTER (status = 'inactiv') OVER listing, 'after_inactive', NULL),
            if(history_id = max(history_id) OVER listing AND h.price <> l.price, 'price_mismatch', NULL)] AS problems
        FROM listing_history h LEFT JOIN listings l USING (listing_id)
        WINDOW listing AS (PARTITION BY listing_id), earlier AS (PARTITION BY listing_id ORDER BY history_id)))
WHERE problem IS NOT NULL
"""

DANGLING_MEMBER = " OR ".join(
    f"""t.{name}_id IS NOT NULL
        AND NOT EXISTS (FROM lookups WHERE member_id = t.{name}_id AND dimension = '{name}')"""
    for name in ("property_type", "deal_type", "build_period", "layout")
)

_RULES = {
    "locality_without_county": (
        "localities",
        "NOT EXISTS (FROM counties WHERE county_id = t.county_id)",
    ),
    "locality_twice": (
        "localities",
        "EXISTS (FROM localities WHERE county_id = t.county_id AND city = t.city AND locality_id < t.locality_id)",
    ),
    "listing_without_dimension": (
        "listings",
        f"NOT EXISTS (FROM localities WHERE locality_id = t.locality_id) OR {DANGLING_MEMBER}",
    ),
    "listing_without_landing_row": (
        "listings",
        "NOT EXISTS (FROM raw_listings WHERE fingerprint = t.fingerprint)",
    ),
    "listing_twice": (
        "listings",
        "EXISTS (FROM listings WHERE fingerprint = t.fingerprint AND listing_id < t.listing_id)",
    ),
    "listing_without_history": (
        "listings",
        "NOT EXISTS (FROM listing_history WHERE listing_id = t.listing_id)",
    ),
    "processed_without_listing": (
        "raw_listings",
        "processed AND NOT EXISTS (FROM listings WHERE fingerprint = t.fingerprint)",
    ),
    "history_without_listing": (
        "listing_history",
        "NOT EXISTS (FROM listings WHERE listing_id = t.listing_id)",
    ),
    "image_without_listing": (
        "listing_images",
        "NOT EXISTS (FROM listings WHERE listing_id = t.listing_id)",
    ),
}

INTEGRITY_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) AS checked, count(*) FILTER ({condition}) AS violations FROM {table} t"
    for rule, (table, condition) in _RULES.items()
)

"""DuckDB SQL reference queries for the landing jobs. Tests compare job output against these."""

WHITE_SPACE = r"[\t-\r \x{85}\pZ]"

LANDING_COLUMNS = """fingerprint, url, county, city, area_m2, floor, build_period, build_year, layout, rooms,
    price, deal_type, property_type, platform, scraped_on, processed, image_urls"""

IDENTITY = (
    "city",
    "county",
    "property_type",
    "area_m2",
    "floor",
    "rooms",
    "build_period",
    "deal_type",
)


def fold_diacritics(text: str) -> str:
    return f"translate({text}, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')"


def identity_form(field: str) -> str:
    return f"lower(trim({fold_diacritics(f"coalesce({field}::VARCHAR, '')")}, ' '))"


def standardize_location(name: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all(trim({fold_diacritics(name)}, ' '), '[\pL\pN]+|[^\pL\pN]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '')"""


FINGERPRINT = f"sha256(concat_ws(chr(31), {', '.join(map(identity_form, IDENTITY))}))"

PROPERTY_CLASS = """CASE
    WHEN regexp_matches(lower(property_type), 'apartament|garsonier') THEN 'Apartament'
    WHEN regexp_matches(lower(property_type), 'cas|vil|duplex') THEN 'Casa'
    WHEN regexp_matches(lower(property_type), 'teren') THEN 'Teren'
    WHEN regexp_matches(lower(property_type), 'spații|spati|birou') THEN 'Spatii comerciale'
    ELSE 'Altele' END"""

STANDARD_FLOOR = "CASE WHEN lower(floor) = 'parter' THEN '0' ELSE floor END"

VALIDATED_RECORDS = f"""
SELECT DISTINCT *, {FINGERPRINT} AS fingerprint, false AS processed, CASE
    WHEN county IS NULL OR regexp_full_match(county, '{WHITE_SPACE}*') THEN 'no_county'
    WHEN city IS NULL OR regexp_full_match(city, '{WHITE_SPACE}*') THEN 'no_city'
    WHEN price IS NULL OR price <= 0 THEN 'bad_price'
    WHEN length(url) > 500 OR length(image_urls) > 4000
        OR greatest(length(county), length(city), length(floor), length(build_period), length(build_year),
                    length(layout), length(rooms)) > 255
        OR greatest(length(deal_type), length(property_type), length(platform)) > 50 THEN 'too_long'
    END AS reason
FROM scraped_listings
"""

VALID_RECORDS = f"SELECT * FROM ({VALIDATED_RECORDS}) WHERE reason IS NULL"

RECORD_VALIDATION_RESULTS = f"SELECT record_id, url, reason IS NULL AS is_valid, reason FROM ({VALIDATED_RECORDS})"

RECORD_FINGERPRINTS = f"SELECT record_id, fingerprint FROM ({VALIDATED_RECORDS})"

STANDARDIZED_RECORDS = f"""
SELECT DISTINCT record_id, {standardize_location("county")} AS county, {standardize_location("city")} AS city,
       {PROPERTY_CLASS} AS property_type, {STANDARD_FLOOR} AS floor
FROM scraped_listings
"""

LANDED_RECORDS = f"""
SELECT {LANDING_COLUMNS}, false AS is_new FROM raw_listings
UNION ALL
SELECT {LANDING_COLUMNS}, true FROM ({VALID_RECORDS})
WHERE fingerprint NOT IN (SELECT fingerprint FROM raw_listings)
QUALIFY row_number() OVER (PARTITION BY fingerprint ORDER BY scraped_on, feed_id, record_id) = 1
"""

LANDING_TABLE = f"SELECT {LANDING_COLUMNS} FROM ({LANDED_RECORDS})"

LANDING_COUNTS = f"""
WITH outcomes AS (
    SELECT feed_id, scraped_on, CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN fingerprint IN (SELECT fingerprint FROM raw_listings) THEN 'stored'
        WHEN row_number() OVER (PARTITION BY fingerprint, reason ORDER BY scraped_on, feed_id, record_id) > 1
            THEN 'duplicate'
        ELSE 'inserted' END AS outcome
    FROM ({VALIDATED_RECORDS}))
SELECT feed_id, scraped_on, count(*) AS records,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'stored') AS already_stored,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM outcomes GROUP BY ALL
"""

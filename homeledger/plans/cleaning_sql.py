"""DuckDB SQL reference queries for the cleaning jobs. Tests compare job output against these."""

from homeledger.plans.landing_sql import (
    FINGERPRINT,
    LANDING_COLUMNS,
    WHITE_SPACE,
    fold_diacritics,
)

_NUMBER_PATTERN = r"[0-9]{1,3}(?:[. \xA0][0-9]{3})+|[0-9]+"
_FLOOR_PATTERN = "etaj|parter|demisol"
_YEAR_PATTERN = "anul construc|an construc"


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def _extract_after_colon(line: str) -> str:
    return _strip_whitespace(f"substr({line}, nullif(instr({line}, ':'), 0) + 1)")


def _last_attribute_line(label: str) -> str:
    return f"list_filter(lines, lambda x: starts_with(x, '{label}'))[-1]"


def _extract_digits(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def _strip_leading_zeros(digits: str) -> str:
    return rf"regexp_replace({digits}, '^0*([0-9]+)$', '\1')"


def _extract_first_number(text: str) -> str:
    return _strip_leading_zeros(f"nullif(regexp_extract({text}, '[0-9]+'), '')")


def _clean_name(name: str) -> str:
    return f"trim(regexp_replace({fold_diacritics(name)}, '{WHITE_SPACE}+', ' ', 'g'), ' ,')"


def _extract_area(text: str) -> str:
    return _extract_digits(
        rf"regexp_extract(lower({text}), '({_NUMBER_PATTERN})([.,][0-9][0-9]?)?[ \xA0]*(m²|m2|mp)', 1)"
    )


_PARSED_TEXTS = f"""
SELECT *,
    list_transform(crumbs, lambda x: CASE WHEN lower(x) LIKE '%vanzare%' THEN 'vanzare'
        WHEN regexp_matches(lower(x), 'inchiriere|inchiriat') THEN 'inchiriere' END) AS crumb_deals,
    list_transform(crumbs, lambda x: CASE WHEN lower(x) LIKE '%apartamente%' THEN 'Apartament'
        WHEN lower(x) LIKE '%case%' THEN 'Casa' WHEN lower(x) LIKE '%terenuri%' THEN 'Teren' END) AS crumb_types,
    list_filter(crumbs, lambda x: x <> '') AS trail,
    list_transform(string_split(address_text, ','), lambda x: {_clean_name("x")}) AS pieces,
    list_transform(lines, lambda x: lower(x)) AS cells
FROM (SELECT DISTINCT * FROM ad_texts)
LEFT JOIN (SELECT feed_id, platform, deal_type AS feed_deal, property_type AS feed_type FROM feeds) USING (feed_id)
"""

_RAW_FIELDS = f"""
SELECT *,
    CASE WHEN platform = 'portal_a' THEN list_filter(crumb_deals, lambda x: x IS NOT NULL)[-1]
        WHEN platform IN ('portal_b', 'portal_c') THEN feed_deal END AS deal_type,
    CASE platform WHEN 'portal_a' THEN list_filter(crumb_types, lambda x: x IS NOT NULL)[-1]
        WHEN 'portal_b' THEN trail[2] WHEN 'portal_c' THEN feed_type END AS property_type,
    CASE platform WHEN 'portal_a' THEN {_clean_name("city_text")} WHEN 'portal_b' THEN {_clean_name("trail[4]")}
        WHEN 'portal_c' THEN pieces[greatest(len(pieces) - 1, 1)] END AS raw_city,
    regexp_replace(
        CASE platform WHEN 'portal_a' THEN {_clean_name("county_text")} WHEN 'portal_b' THEN {_clean_name("trail[3]")}
            WHEN 'portal_c' THEN pieces[-1] END, '^Judetul ', '') AS raw_county,
    CASE platform WHEN 'portal_b' THEN lower(floor_text)
        WHEN 'portal_c' THEN list_filter(cells, lambda x: regexp_matches(x, '{_FLOOR_PATTERN}'))[-1]
        END AS floor_source,
    try_cast(regexp_extract(CASE platform WHEN 'portal_b' THEN year_text
        WHEN 'portal_c' THEN list_filter(cells, lambda x: regexp_matches(x, '[0-9]{{4}}')
            AND regexp_matches(x, '{_YEAR_PATTERN}') AND NOT regexp_matches(x, '{_FLOOR_PATTERN}'))[-1]
        END, '[0-9]{{4}}') AS INTEGER) AS built,
    list_filter(cells, lambda x: x LIKE '%camere%' AND regexp_matches(x, '[0-9]')
        AND NOT regexp_matches(x, '{_FLOOR_PATTERN}|{_YEAR_PATTERN}'))[-1] AS rooms_cell,
    list_filter(crumbs, lambda x, i: x IS NOT NULL
        AND list_filter(crumb_types[:i], lambda t: t IS NOT NULL)[-1] = 'Apartament')[-1] AS flat_crumb,
    list_filter(coalesce(image_srcs, []), lambda x: CASE
        WHEN platform IN ('portal_a', 'portal_c') THEN x LIKE '%img.adcdn.example%'
        WHEN platform = 'portal_b' THEN x LIKE '%homecdn.example%gallery-main%' END) AS own_images
FROM ({_PARSED_TEXTS})
"""

_CLEANED_FIELDS = f"""
SELECT *, fetched_at::DATE AS scraped_on, false AS processed,
    CASE WHEN raw_city <> '' AND raw_county <> '' THEN
        CASE WHEN raw_county LIKE 'Bucuresti%' THEN 'Bucuresti' ELSE raw_county END END AS county,
    CASE WHEN raw_city <> '' AND raw_county <> '' THEN CASE
        WHEN raw_county NOT LIKE 'Bucuresti%' THEN raw_city
        WHEN platform = 'portal_b' AND raw_city NOT LIKE '%Bucuresti%' THEN 'Bucuresti, ' || raw_city
        WHEN platform = 'portal_c'
            THEN coalesce('Bucuresti, ' || list_filter(pieces, lambda x: x LIKE '%Sector%')[1], 'Bucuresti')
        ELSE raw_city END END AS city,
    try_cast({_extract_digits(f"regexp_extract(price_text, '{_NUMBER_PATTERN}')")} AS BIGINT) AS price,
    try_cast(CASE platform WHEN 'portal_a' THEN {_extract_digits(_extract_after_colon(_last_attribute_line("Suprafata utila")))}
        WHEN 'portal_b' THEN {_extract_area("list_filter(area_texts, lambda x: x IS NOT NULL)[1]")}
        WHEN 'portal_c' THEN list_filter(
            list_transform(list_filter(area_texts, lambda x: regexp_matches(x, 'm²|Suprafata')),
                           lambda x: {_extract_area("x")}),
            lambda x: ltrim(x, '0') <> '')[1] END AS INTEGER) AS area_m2,
    CASE WHEN platform = 'portal_a' THEN {_extract_after_colon(_last_attribute_line("Etaj"))}
        WHEN floor_source LIKE '%parter%' THEN 'Parter' WHEN floor_source LIKE '%demisol%' THEN 'Demisol'
        WHEN regexp_matches(floor_source, 'mansard[aă]') THEN 'Mansarda'
        ELSE {_extract_first_number("floor_source")} END AS floor,
    CASE platform WHEN 'portal_a' THEN CASE
            WHEN rooms_text LIKE 'Camere%' THEN {_extract_after_colon("rooms_text")}
            WHEN property_type = 'Casa' AND {_last_attribute_line("Camere")} IS NOT NULL THEN {_extract_after_colon(_last_attribute_line("Camere"))}
            ELSE {_extract_digits("flat_crumb")} END
        WHEN 'portal_b' THEN {_strip_leading_zeros(_strip_whitespace("rooms_text"))}
        WHEN 'portal_c' THEN {_extract_first_number("rooms_cell")} END AS rooms,
    built::VARCHAR AS build_year,
    CASE WHEN platform = 'portal_a' THEN {_extract_after_colon(_last_attribute_line("An constructie"))}
        WHEN built >= 2000 THEN '2000+' WHEN built >= 1990 THEN '1990-1999'
        WHEN built >= 1977 THEN '1977-1989' WHEN built < 1977 THEN '<1977' END AS build_period,
    CASE platform WHEN 'portal_a' THEN {_extract_after_colon(_last_attribute_line("Compartimentare"))}
        WHEN 'portal_b' THEN list_filter(lines, lambda x: regexp_matches(lower(x), 'decomandat|circular'))[1]
        WHEN 'portal_c' THEN list_transform(
            regexp_extract_all(lower(description), 'semidecomandat|nedecomandat|decomandat|circular'),
            lambda x: upper(x[1]) || x[2:])[1] END AS layout,
    list_filter(own_images, lambda x, i: list_position(own_images, x) = i) AS photos
FROM ({_RAW_FIELDS})
"""

CLEANED_ADS = f"""
SELECT *, {FINGERPRINT} AS fingerprint, coalesce(array_to_string(photos, ';'), '') AS image_urls, CASE
    WHEN platform IS NULL OR platform NOT IN ('portal_a', 'portal_b', 'portal_c') THEN 'unknown_feed'
    WHEN platform = 'portal_b' AND len(trail) IN (2, 3) THEN 'short_crumbs'
    WHEN city IS NULL AND (platform = 'portal_a' OR platform = 'portal_b' AND len(trail) >= 4) THEN 'bad_location'
    WHEN platform = 'portal_a' AND (
        regexp_full_match(rooms_text, 'Camere[^:]*') OR 0 < len(list_filter(lines, lambda x:
            regexp_full_match(x, '(Suprafata utila|Etaj|An constructie|Compartimentare)[^:]*')
            OR regexp_full_match(x, 'Camere[^:]*') AND property_type = 'Casa'
            OR regexp_full_match(x, 'Suprafata utila[^:]*:[^0-9]*')))) THEN 'bad_attribute'
    END AS reason
FROM ({_CLEANED_FIELDS})
"""

AD_RECORDS = (
    f"SELECT text_id, {LANDING_COLUMNS} FROM ({CLEANED_ADS}) WHERE reason IS NULL"
)
REJECTED_ADS = (
    f"SELECT text_id, url, reason FROM ({CLEANED_ADS}) WHERE reason IS NOT NULL"
)
AD_LOCATIONS = f"SELECT text_id, city, county FROM ({CLEANED_ADS})"
AD_CLASSES = f"SELECT text_id, deal_type, property_type FROM ({CLEANED_ADS})"
AD_PRICES = f"SELECT text_id, price FROM ({CLEANED_ADS})"
AD_AREAS = f"SELECT text_id, area_m2 FROM ({CLEANED_ADS})"
AD_FLOORS = f"SELECT text_id, floor FROM ({CLEANED_ADS})"
AD_ROOMS = f"SELECT text_id, rooms FROM ({CLEANED_ADS})"
AD_BUILD_YEARS = f"SELECT text_id, build_year, build_period FROM ({CLEANED_ADS})"
AD_LAYOUTS = f"SELECT text_id, layout FROM ({CLEANED_ADS})"
AD_GALLERIES = (
    f"SELECT text_id, image_urls, len(photos)::INTEGER AS images FROM ({CLEANED_ADS})"
)

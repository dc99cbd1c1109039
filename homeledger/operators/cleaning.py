"""Parse raw ad text into listing records using portal-specific rules.

Each step takes ads with the ad_texts columns plus the feed's platform, deal_type and property_type,
and adds its fields as native expressions, so there is no shuffle and all work stays in the JVM. Fields are
null for an unknown platform, and null array elements never match a rule.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions import homes
from homeledger.functions.homes import FLAT, HOUSE, LAND
from homeledger.functions.lists import first_where, last_item, last_where
from homeledger.functions.numbers import (
    extract_digits,
    area_digits,
    extract_first_number,
    parse_price,
    parse_year,
    strip_leading_zeros,
)
from homeledger.functions.places import CAPITAL, county_name, tidy_place
from homeledger.functions.text import (
    extract_after_colon,
    contains_any,
    label_by_keywords,
    starts_with_any,
    strip,
)
from homeledger.operators.portals import PORTAL_A, PORTAL_B, PORTAL_C, PORTALS
from homeledger.sources.schemas import RENT, SALE

# Portal A: breadcrumb keywords and attribute line labels.
BREADCRUMB_DEAL_KEYWORDS = {SALE: ("vanzare",), RENT: ("inchiriere", "inchiriat")}
BREADCRUMB_PROPERTY_KEYWORDS = {
    FLAT: ("apartamente",),
    HOUSE: ("case",),
    LAND: ("terenuri",),
}
AREA_LABEL = "Suprafata utila"
FLOOR_LABEL = "Etaj"
PERIOD_LABEL = "An constructie"
LAYOUT_LABEL = "Compartimentare"
ROOMS_LABEL = "Camere"

# Portal C: keywords that classify a detail cell (the first matching topic wins), and area markers.
CELL_TOPIC_KEYWORDS = {
    "floor": ("etaj", "parter", "demisol"),
    "year": ("anul construc", "an construc"),
    "rooms": ("camere",),
}
AREA_MARKERS = ("m²", "Suprafata")

# Per-platform filters that separate listing photos from icons and banners. Each filter lists substrings that
# the URL must contain in order. A URL only needs to match one filter.
PhotoFilters = Mapping[str, Sequence[Sequence[str]]]
PHOTO_FILTERS: PhotoFilters = {
    PORTAL_A: [["img.adcdn.example"]],
    PORTAL_B: [["homecdn.example", "gallery-main"]],
    PORTAL_C: [["img.adcdn.example"]],
}


def clean_ads(ads: DataFrame, photo_filters: PhotoFilters = PHOTO_FILTERS) -> DataFrame:
    """Add all landing table columns and a reject ``reason``, which is null for valid ads."""
    for step in (
        with_reject_reason,
        with_area,
        with_floor,
        with_rooms,
        with_build_year,
        with_layout,
    ):
        ads = step(ads)
    ads = with_photos(ads, photo_filters)
    return ads.withColumns(
        {
            "price": parse_price(F.col("price_text")),
            "fingerprint": homes.fingerprint(),
            "scraped_on": F.col("fetched_at").cast("date"),
            "processed": F.lit(False),
        }
    )


def with_deal_and_property_types(ads: DataFrame) -> DataFrame:
    """Set deal_type and property_type, using the breadcrumbs where the feed doesn't determine them."""
    if "_crumbs" in ads.columns:
        return ads

    def classify_breadcrumb(text: Column) -> Column:
        deal_type = label_by_keywords(text, BREADCRUMB_DEAL_KEYWORDS)
        property_type = label_by_keywords(text, BREADCRUMB_PROPERTY_KEYWORDS)
        return F.struct(
            text.alias("text"), deal_type.alias("deal"), property_type.alias("type")
        )

    ads = _with_portal_column(
        _with_breadcrumbs(ads),
        "_crumbs",
        PORTAL_A,
        lambda: F.transform(_lowercase_texts("crumbs"), classify_breadcrumb),
    )
    last_deal_type, last_property_type = (
        last_item(F.array_compact(f"_crumbs.{name}")) for name in ("deal", "type")
    )
    return ads.withColumns(
        {
            "deal_type": _by_portal(
                last_deal_type, F.col("deal_type"), F.col("deal_type")
            ),
            "property_type": _by_portal(
                last_property_type, F.get("_trail", 1), F.col("property_type")
            ),
        }
    )


def with_location(ads: DataFrame) -> DataFrame:
    """Add city and county, both null if either is missing. In the capital, the district follows the city name.

    Portal B's breadcrumbs are home, type, county, city; portal C's address ends with city and county.
    """
    ads = _with_portal_column(
        _with_breadcrumbs(ads),
        "_address",
        PORTAL_C,
        lambda: F.transform(F.split("address_text", ","), tidy_place),
    )
    address = F.col("_address")
    city = F.col("city")
    county = F.col("county")
    capital = F.lit(CAPITAL)
    location_columns = {
        "city": _by_portal(
            tidy_place(F.col("city_text")),
            tidy_place(F.get("_trail", 3)),
            F.coalesce(F.try_element_at(address, F.lit(-2)), last_item(address)),
        ),
        "county": county_name(
            _by_portal(
                tidy_place(F.col("county_text")),
                tidy_place(F.get("_trail", 2)),
                last_item(address),
            )
        ),
    }
    district = _by_portal(
        city,
        F.when(city.contains(CAPITAL), city).otherwise(
            F.concat_ws(", ", capital, city)
        ),
        F.concat_ws(
            ", ", capital, first_where(address, lambda part: part.contains("Sector"))
        ),
    )
    is_complete = (city != "") & (county != "")
    return ads.withColumns(location_columns).withColumns(
        {
            "city": F.when(
                is_complete, F.when(county == capital, district).otherwise(city)
            ),
            "county": F.when(is_complete, county),
        }
    )


def with_area(ads: DataFrame) -> DataFrame:
    """Add area_m2. Portal A's digits are concatenated, decimals included; stored fingerprints depend on this."""
    area_cells = F.filter("area_texts", lambda cell: contains_any(cell, AREA_MARKERS))
    digits = _by_portal(
        extract_digits(extract_after_colon(_last_attribute_line(AREA_LABEL))),
        area_digits(F.get(F.array_compact("area_texts"), 0)),
        first_where(
            F.transform(area_cells, area_digits), lambda area: area.rlike("[1-9]")
        ),
    )
    return ads.withColumn("area_m2", digits.try_cast("int"))


def with_floor(ads: DataFrame) -> DataFrame:
    """Add floor. Portal A's value is kept verbatim; the others are parsed to a floor name or number."""
    with_floor_text = _with_detail_cells(ads).withColumn(
        "floor",
        _by_portal(
            _last_attribute_line(FLOOR_LABEL),
            F.col("floor_text"),
            _last_matching_cell("floor"),
        ),
    )
    raw_floor = F.when(
        F.col("platform") == PORTAL_A, extract_after_colon(F.col("floor"))
    )
    return with_floor_text.withColumn(
        "floor", raw_floor.otherwise(homes.parse_floor(F.col("floor")))
    )


def with_rooms(ads: DataFrame) -> DataFrame:
    """Add rooms. Portal A uses the rooms element, then a house's attribute line, then a flat's breadcrumb."""

    def track_flat_crumb(acc: Column, crumb: Column) -> Column:
        property_type = F.coalesce(crumb["type"], acc["type"])
        text = F.when(property_type == FLAT, crumb["text"]).otherwise(acc["text"])
        return F.struct(property_type.alias("type"), text.alias("text"))

    last_flat_crumb = F.aggregate(
        "_crumbs",
        F.lit(None).cast("struct<type: string, text: string>"),
        track_flat_crumb,
    )["text"]
    rooms_text = F.col("rooms_text")
    rooms_line = _last_attribute_line(ROOMS_LABEL)
    rooms = _by_portal(
        F.when(rooms_text.startswith(ROOMS_LABEL), extract_after_colon(rooms_text))
        .when(
            (F.col("property_type") == HOUSE) & rooms_line.isNotNull(),
            extract_after_colon(rooms_line),
        )
        .otherwise(extract_digits(last_flat_crumb)),
        strip_leading_zeros(strip(rooms_text)),
        extract_first_number(_last_matching_cell("rooms", holding="[0-9]")),
    )
    return _with_detail_cells(with_deal_and_property_types(ads)).withColumn(
        "rooms", rooms
    )


def with_build_year(ads: DataFrame) -> DataFrame:
    """Add build_year and build_period. Portal A has no year, only a period, which is kept verbatim."""
    year = parse_year(
        _by_portal(
            None, F.col("year_text"), _last_matching_cell("year", holding="[0-9]{4}")
        )
    )
    raw_period = F.when(
        F.col("platform") == PORTAL_A,
        extract_after_colon(_last_attribute_line(PERIOD_LABEL)),
    )
    period = raw_period.otherwise(homes.build_period(F.col("build_year")))
    with_year = _with_detail_cells(ads).withColumn("build_year", year)
    return with_year.withColumns(
        {"build_year": F.col("build_year").cast("string"), "build_period": period}
    )


def with_layout(ads: DataFrame) -> DataFrame:
    """Add layout from an attribute value, a matching amenity's full text, or the description's first keyword."""
    layout = _by_portal(
        extract_after_colon(_last_attribute_line(LAYOUT_LABEL)),
        first_where(F.col("lines"), lambda amenity: amenity.rlike(homes.LAYOUTS)),
        homes.extract_layout(F.col("description")),
    )
    return ads.withColumn("layout", layout)


def is_listing_photo(
    src: Column, photo_filters: PhotoFilters = PHOTO_FILTERS
) -> Column:
    """Check whether an image URL matches a filter for its platform. Omitted platforms use the default filters."""

    def matches_any(filters: Sequence[Sequence[str]]) -> Column:
        is_match = F.lit(False)
        for substrings in filters:
            is_match |= src.like(
                "%".join(
                    [
                        "",
                        *[re.sub(r"([%_\\])", r"\\\1", text) for text in substrings],
                        "",
                    ]
                )
            )
        return is_match

    return _by_portal(
        *[
            matches_any(photo_filters.get(portal, PHOTO_FILTERS[portal]))
            for portal in PORTALS
        ]
    )


def with_photos(
    ads: DataFrame, photo_filters: PhotoFilters = PHOTO_FILTERS
) -> DataFrame:
    """Add ``photos``, deduplicated and in page order, and image_urls, the same URLs joined with semicolons."""
    photos = F.array_distinct(
        F.filter(
            F.coalesce("image_srcs", F.array()),
            lambda src: is_listing_photo(src, photo_filters),
        )
    )
    return ads.withColumn("photos", photos).withColumn(
        "image_urls", F.array_join("photos", ";")
    )


def with_reject_reason(ads: DataFrame) -> DataFrame:
    """Add the deal and property types, the location, and a reject ``reason``, which is null for valid ads."""

    def is_malformed(line: Column) -> Column:
        requires_colon = starts_with_any(
            line, (FLOOR_LABEL, PERIOD_LABEL, LAYOUT_LABEL)
        )
        requires_colon |= line.startswith(ROOMS_LABEL) & (
            F.col("property_type") == HOUSE
        )
        return (requires_colon & ~line.contains(":")) | (
            line.startswith(AREA_LABEL) & ~line.rlike(":[^0-9]*[0-9]")
        )

    rooms_text = F.col("rooms_text")
    crumb_count = F.size("_trail")
    missing_location = F.col("county").isNull()
    malformed = F.exists("lines", is_malformed) | (
        rooms_text.startswith(ROOMS_LABEL) & ~rooms_text.contains(":")
    )
    reason = _by_portal(
        F.when(missing_location, "bad_location").when(malformed, "bad_attribute"),
        F.when(crumb_count.between(2, 3), "short_crumbs").when(
            (crumb_count > 3) & missing_location, "bad_location"
        ),
        None,
    )
    return with_location(with_deal_and_property_types(ads)).withColumn(
        "reason", reason.otherwise("unknown_feed")
    )


def _by_portal(
    expr_a: Column | None, expr_b: Column | None, expr_c: Column | None
) -> Column:
    platform = F.col("platform")
    return (
        F.when(platform == PORTAL_A, expr_a)
        .when(platform == PORTAL_B, expr_b)
        .when(platform == PORTAL_C, expr_c)
    )


def _with_portal_column(
    ads: DataFrame, name: str, portal: str, build_expr: Callable[[], Column]
) -> DataFrame:
    """Add a shared helper column unless it already exists. It is populated only for ``portal``."""
    return (
        ads
        if name in ads.columns
        else ads.withColumn(name, F.when(F.col("platform") == portal, build_expr()))
    )


def _with_breadcrumbs(ads: DataFrame) -> DataFrame:
    return _with_portal_column(
        ads, "_trail", PORTAL_B, lambda: F.filter("crumbs", lambda text: text != "")
    )


def _with_detail_cells(ads: DataFrame) -> DataFrame:
    def with_topic(text: Column) -> Column:
        return F.struct(
            text.alias("text"),
            label_by_keywords(text, CELL_TOPIC_KEYWORDS).alias("topic"),
        )

    return _with_portal_column(
        ads,
        "_cells",
        PORTAL_C,
        lambda: F.transform(_lowercase_texts("lines"), with_topic),
    )


def _lowercase_texts(column: str) -> Column:
    return F.transform(F.array_compact(column), lambda text: F.lower(text))


def _last_attribute_line(label: str) -> Column:
    """Return the last attribute line that starts with ``label``."""
    return last_where(F.col("lines"), lambda line: line.startswith(label))


def _last_matching_cell(topic: str, holding: str = "") -> Column:
    """Return the text of the last detail cell for ``topic`` that matches the regex ``holding``."""
    return last_where(
        F.col("_cells"),
        lambda cell: (cell["topic"] == topic) & cell["text"].rlike(holding),
    )["text"]

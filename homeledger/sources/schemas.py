"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

_AD_FIELDS = """
    url string, county string, city string, area_m2 int, floor string, build_period string,
    build_year string, layout string, rooms string, price bigint, deal_type string,
    property_type string, platform string, scraped_on date"""

INPUT_SCHEMAS = {
    "feeds": """
        feed_id bigint, platform string, base_url string, search_url string, deal_type string,
        property_type string""",
    "fetched_pages": """
        fetch_id bigint, feed_id bigint, kind string, url string, final_url string, html string,
        fetch_error string, fetched_at timestamp_ntz""",
    "ad_texts": """
        text_id bigint, feed_id bigint, url string, fetched_at timestamp_ntz, crumbs array<string>,
        city_text string, county_text string, address_text string, lines array<string>,
        area_texts array<string>, floor_text string, year_text string, rooms_text string,
        description string, price_text string, image_srcs array<string>""",
    "scraped_listings": f"record_id bigint, feed_id bigint, {_AD_FIELDS}, image_urls string",
    "observations": """
        check_id bigint, url string, observed_price bigint, fetch_error string,
        checked_at timestamp_ntz""",
}

WAREHOUSE_SCHEMAS = {
    "raw_listings": f"fingerprint string, {_AD_FIELDS}, processed boolean, image_urls string",
    "counties": "county_id bigint, county string",
    "localities": "locality_id bigint, county_id bigint, city string",
    "lookups": "member_id bigint, dimension string, name string",
    "listings": """
        listing_id bigint, locality_id bigint, property_type_id bigint, deal_type_id bigint,
        build_period_id bigint, layout_id bigint, area_m2 int, floor string, build_year string,
        layout string, price bigint, published_on date, fingerprint string""",
    "listing_history": """
        history_id bigint, listing_id bigint, price bigint, status string, valid_from date,
        valid_to date""",
    "listing_images": "image_id bigint, listing_id bigint, image_url string, position int",
}

SCHEMAS = INPUT_SCHEMAS | WAREHOUSE_SCHEMAS

# Small dimensions stored in the shared lookups table. Listings reference each by `<name>_id`.
LOOKUP_DIMENSIONS = ("property_type", "deal_type", "build_period", "layout")

# Values of listing_history.status: current, closed by a price change, and closed permanently.
ACTIVE = "activ"
SUPERSEDED = "modificat"
INACTIVE = "inactiv"

# Values of deal_type.
SALE, RENT = "vanzare", "inchiriere"


def get_column_names(table: str) -> list[str]:
    """Return the table's column names in schema order. The first column is the primary key."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def get_column_types(table: str) -> list[str]:
    return [field.split()[1] for field in SCHEMAS[table].split(",")]


LANDING_COLUMNS = get_column_names("raw_listings")

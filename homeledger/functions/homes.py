"""Column expressions for property attributes (type, floor, build period, layout) and the property fingerprint."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.numbers import extract_first_number
from homeledger.functions.text import first_match, fold_diacritics, label_by_keywords

FLAT = "Apartament"
HOUSE = "Casa"
LAND = "Teren"
COMMERCIAL = "Spatii comerciale"
OTHER = "Altele"

# Property class -> keywords to match in a portal's raw property type. The first matching class takes precedence.
PROPERTY_CLASSES = {
    FLAT: ("apartament", "garsonier"),
    HOUSE: ("cas", "vil", "duplex"),
    LAND: ("teren",),
    COMMERCIAL: ("spații", "spati", "birou"),
}

# Keywords for non-numeric floors: ground floor, semi-basement and attic.
NAMED_FLOORS = {
    "Parter": ("parter",),
    "Demisol": ("demisol",),
    "Mansarda": ("mansarda", "mansardă"),
}

# Build period labels, keyed by start year.
BUILD_PERIODS = {0: "<1977", 1977: "1977-1989", 1990: "1990-1999", 2000: "2000+"}

# Regex matching the room layout types.
LAYOUTS = "(?i)semidecomandat|nedecomandat|decomandat|circular"

# Columns that form a property's natural key, in hashing order.
IDENTITY_FIELDS = (
    "city",
    "county",
    "property_type",
    "area_m2",
    "floor",
    "rooms",
    "build_period",
    "deal_type",
)


def classify_property_type(
    raw_type: Column, classes: Mapping[str, Iterable[str]] = PROPERTY_CLASSES
) -> Column:
    """Map a portal's raw property type to a class, defaulting to ``OTHER`` for unknown or null values."""
    return F.coalesce(label_by_keywords(F.lower(raw_type), classes), F.lit(OTHER))


def parse_floor(text: Column) -> Column:
    """Extract a named floor from the text, falling back to the first number."""
    return F.coalesce(
        label_by_keywords(F.lower(text), NAMED_FLOORS), extract_first_number(text)
    )


def normalize_floor(floor: Column) -> Column:
    """Normalize the ground floor to its warehouse value, ``'0'``."""
    return F.when(F.lower(floor) == "parter", "0").otherwise(floor)


def build_period(year: Column, periods: Mapping[int, str] = BUILD_PERIODS) -> Column:
    """Return the label of the latest period that starts in or before ``year``."""
    return F.coalesce(
        *[
            F.when(year >= start, periods[start])
            for start in sorted(periods, reverse=True)
        ]
    )


def extract_layout(text: Column) -> Column:
    """Extract the first room layout mentioned in free text and capitalize it."""
    return F.initcap(first_match(text, LAYOUTS))


def identity_form(field: str) -> Column:
    """Normalize a key column for comparison: replace null with an empty string, fold diacritics, trim and lowercase."""
    return F.lower(
        F.trim(fold_diacritics(F.coalesce(F.col(field).cast("string"), F.lit(""))))
    )


def fingerprint(fields: Iterable[str] = IDENTITY_FIELDS) -> Column:
    """Compute the SHA-256 key that identifies a property across portals and runs, regardless of URL or price."""
    return F.sha2(F.concat_ws("\x1f", *map(identity_form, fields)), 256)

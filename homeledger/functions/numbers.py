"""Parse the number formats used by listing portals. Values that fail to parse or overflow their type become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.text import first_match

# An integer with optional thousands separators: dots, spaces or non-breaking spaces.
NUMBER_PATTERN = r"[0-9]{1,3}(?:[. \xA0][0-9]{3})+|[0-9]+"

# NUMBER_PATTERN followed by optional decimals and a square-metre unit.
AREA_PATTERN = rf"(?i)({NUMBER_PATTERN})(?:[.,][0-9]{{1,2}})?[ \xA0]*(?:m²|m2|mp)"


def extract_digits(text: Column) -> Column:
    """Keep only ASCII digits, returning an empty string if there are none."""
    return F.regexp_replace(text, "[^0-9]+", "")


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros from an all-digit string of any length. Other strings are unchanged."""
    return F.regexp_replace(text, r"\A0+(?=[0-9]+\z)", "")


def extract_first_number(text: Column) -> Column:
    """Extract the first digit sequence without leading zeros, e.g. ``'03/8'`` -> ``'3'``."""
    return first_match(text, "0*([0-9]+)", 1)


def parse_price(text: Column) -> Column:
    """Parse the first number in a price string, dropping decimals, e.g. ``'1.250,50 EUR'`` -> 1250."""
    return extract_digits(F.regexp_extract(text, NUMBER_PATTERN, 0)).try_cast("bigint")


def area_digits(text: Column) -> Column:
    """Extract the integer digits of the first area in square metres, e.g. ``'1.200,5 mp'`` -> ``'1200'``."""
    return extract_digits(F.regexp_extract(text, AREA_PATTERN, 1))


def parse_year(text: Column) -> Column:
    """Parse the first four consecutive digits as a year, without range validation."""
    return F.regexp_extract(text, "[0-9]{4}", 0).try_cast("int")

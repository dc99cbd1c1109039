"""Clean place names during scraping and normalize them when loading the warehouse."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.text import fold_diacritics

CAPITAL = "Bucuresti"


def tidy_place(name: Column) -> Column:
    """Fold diacritics, collapse whitespace, and trim leading and trailing spaces and commas."""
    return F.btrim(
        F.regexp_replace(fold_diacritics(name), r"(?U)\s+", " "), F.lit(" ,")
    )


def county_name(cleaned_name: Column) -> Column:
    """Strip the ``Judetul`` (county) prefix and map any name starting with ``CAPITAL`` to ``CAPITAL``."""
    name = F.regexp_replace(cleaned_name, r"\AJudetul ", "")
    return F.regexp_replace(name, rf"(?s)\A{CAPITAL}.+", CAPITAL)


def normalize_place_name(name: Column) -> Column:
    """Normalize a place name for the warehouse, e.g. ``' vrelmești-de JOS '`` -> ``'Vrelmesti-De Jos'``.

    Each alphanumeric token is capitalized separately because ``initcap`` only treats spaces as word boundaries.
    """

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A[\p{L}\p{N}]"), capitalized).otherwise(token)

    tokens = F.regexp_extract_all(
        F.trim(fold_diacritics(name)), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"), 0
    )
    return F.array_join(F.transform(tokens, capitalize), "")

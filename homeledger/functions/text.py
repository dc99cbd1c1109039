"""Column expressions for cleaning and matching strings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Romanian letters with diacritics, in both comma and cedilla forms, and their ASCII equivalents.
DIACRITICS = "ăâîșțşţĂÂÎȘȚŞŢ"
ASCII_EQUIVALENTS = "aaiststAAISTST"


def fold_diacritics(text: Column) -> Column:
    return F.translate(text, DIACRITICS, ASCII_EQUIVALENTS)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, unlike ``trim``, which only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"(?U)\S")


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the first match of ``pattern``, or null where ``regexp_extract`` would return an empty string."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def starts_with_any(text: Column, prefixes: Iterable[str]) -> Column:
    return reduce(or_, [text.startswith(prefix) for prefix in prefixes])


def label_by_keywords(
    text: Column, keywords_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label with a keyword that occurs in ``text``, or null if none matches."""
    return F.coalesce(
        *[
            F.when(contains_any(text, keywords), label)
            for label, keywords in keywords_by_label.items()
        ]
    )


def extract_after_colon(line: Column) -> Column:
    """Extract the stripped value from a ``label: value`` line, or return null if there is no colon."""
    return strip(F.get(F.split(line, ":", 2), 1))

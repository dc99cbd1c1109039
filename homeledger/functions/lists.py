"""Column expressions for small arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_item(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(items, predicate), 0)


def last_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return last_item(F.filter(items, predicate))


def ordered_pairs(items: Column) -> Column:
    """Pair each item with every later item as ``(first, second)`` structs. Use only on arrays of bounded length."""

    def pair_with_remaining(first: Column, index: Column) -> Column:
        remaining = F.slice(items, index + 2, F.size(items))
        return F.transform(
            remaining,
            lambda second: F.struct(first.alias("first"), second.alias("second")),
        )

    return F.flatten(F.transform(items, pair_with_remaining))

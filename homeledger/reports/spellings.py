"""Fuzzy-match new location names to existing localities, using blocking to avoid a cross join per county.

Each existing name is split into segments, and two edits affect at most two of them. Any name within two edits
therefore contains all the other segments, shifted by a known offset. Names are joined on their length and the
segments left after omitting each pair of segments. The edit distance is computed once per candidate pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.dimensions import LOCATION_COLUMNS, count_locations
from homeledger.operators.facts import pending_rows
from homeledger.operators.keys import first_per_key
from homeledger.operators.skew import repartition_if_small
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_tables

MAX_EDITS = 2

# Short names use one segment per character. Long names use longer segments to limit the number of blocking keys.
MAX_SEGMENTS = 16

# Possible length changes, in characters, of the two edited segments.
_LENGTH_DELTAS = [
    (d1, d2)
    for d1 in range(-2, 3)
    for d2 in range(-2, 3)
    if abs(d1) + abs(d2) <= MAX_EDITS
]


def with_blocking_keys(
    locations: DataFrame, name_column: str, is_edited: bool
) -> DataFrame:
    """Return one row per location and blocking ``key``. Edited names get the keys of every possible original."""
    deltas = [
        F.struct(F.lit(d1).alias("grown_1"), F.lit(d2).alias("grown_2"))
        for d1, d2 in _LENGTH_DELTAS
    ]
    deltas = deltas if is_edited else [deltas[_LENGTH_DELTAS.index((0, 0))]]
    length, segments, first, second = map(
        F.col, ("length", "segments", "first", "second")
    )
    first_delta = F.col("grown_1")
    total_delta = F.col("grown_1") + F.col("grown_2")

    def slice_name(low: Column, high: Column, offset: Column | int) -> Column:
        start, stop = (
            F.floor(bound.cast("bigint") * length / segments).cast("int")
            for bound in (low, high)
        )
        return F.substr(F.col(name_column), start + offset + 1, stop - start)

    unedited = [
        slice_name(F.lit(0), first, 0),
        slice_name(first + 1, second, first_delta),
        slice_name(second + 1, segments, total_delta),
    ]
    return (
        locations.select("*", F.inline(F.array(*deltas)))
        .withColumn("length", F.length(name_column) - total_delta)
        .filter(length >= 0)
        .withColumn(
            "segments", F.least(F.greatest(length, F.lit(2)), F.lit(MAX_SEGMENTS))
        )
        .withColumn("first", F.explode(F.sequence(F.lit(0), segments - 2)))
        .withColumn("second", F.explode(F.sequence(first + 1, segments - 1)))
        .select(
            *locations.columns,
            F.xxhash64(length, first, second, *unedited).alias("key")
        )
    )


def suggest_localities(
    landed: DataFrame, counties: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return each new location in the pending rows with its closest same-county match within ``MAX_EDITS``, if any."""
    existing = localities.join(counties, "county_id")
    new_locations = materialize(
        count_locations(pending_rows(landed)).join(
            existing, LOCATION_COLUMNS, "left_anti"
        )
    )
    candidates = existing.select(
        "county",
        F.col("locality_id").alias("match_id"),
        F.col("city").alias("match_city"),
    )
    # Force a sort-merge join: Spark estimates size from the locality files and would broadcast the much larger key set.
    # Compute the distance in a generator, because a plain filter on it would be pushed down into the join.
    matches = (
        with_blocking_keys(
            repartition_if_small(new_locations.select(LOCATION_COLUMNS)),
            "city",
            is_edited=True,
        )
        .join(
            with_blocking_keys(
                repartition_if_small(candidates), "match_city", is_edited=False
            ).hint("merge"),
            ["county", "key"],
        )
        .drop("key")
        .distinct()
        .select(
            "*",
            F.explode(F.array(F.levenshtein("city", "match_city", MAX_EDITS))).alias(
                "distance"
            ),
        )
        .filter(F.col("distance") >= 0)
    )
    best_matches = first_per_key(matches, LOCATION_COLUMNS, ["distance", "match_id"])
    return new_locations.withColumnRenamed("rows", "pending_rows").join(
        best_matches, LOCATION_COLUMNS, "left"
    )


def misspelt_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an existing locality for each new location name that looks like a misspelling.

    A match must be in the same county and within an edit distance of two. Unmatched locations are included with
    null match columns.
    """
    return suggest_localities(
        *read_tables(spark, data_dir, "raw_listings", "counties", "localities")
    )

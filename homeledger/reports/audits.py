"""Data quality checks for uniqueness, referential integrity and history consistency."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.dimensions import with_member_names, with_location_names
from homeledger.operators.history import group_history_by_listing
from homeledger.sources.schemas import (
    ACTIVE,
    INACTIVE,
    LOOKUP_DIMENSIONS,
    WAREHOUSE_SCHEMAS,
)
from homeledger.sources.tables import read_tables


def find_history_problems(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per history row and problem. Each listing's rows are evaluated in ``history_id`` order."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    status = F.col("status")
    active_flag = (status == ACTIVE).cast("int")
    inactive_flag = (status == INACTIVE).cast("int")
    annotated = group_history_by_listing(history).annotate(
        history,
        previous=["valid_to"],
        sums_before={
            "rows_before": F.lit(1),
            "actives_before": active_flag,
            "inactives_before": inactive_flag,
        },
        totals={"rows": F.lit(1), "actives": active_flag},
    )
    previous_end = F.col("previous.valid_to")
    is_last = F.col("rows_before") + 1 == F.col("rows")
    problem_conditions = {
        "reversed": end < start,
        "overlap": F.col("previous").isNotNull()
        & (previous_end.isNull() | (previous_end > start)),
        "gap": previous_end < start,
        "unclosed": (status != ACTIVE) & end.isNull(),
        "extra_active": (status == ACTIVE)
        & (F.col("actives_before") + 1 < F.col("actives")),
        "after_inactive": F.col("inactives_before") > 0,
        "price_mismatch": is_last & (F.col("price") != F.col("listing_price")),
    }
    problems = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in problem_conditions.items()]
        )
    )
    prices = listings.select("listing_id", F.col("price").alias("listing_price"))
    return annotated.join(prices, "listing_id", "left").select(
        "history_id", F.explode(problems).alias("problem"), "listing_id"
    )


def count_integrity_violations(
    landed: DataFrame,
    counties: DataFrame,
    localities: DataFrame,
    lookups: DataFrame,
    listings: DataFrame,
    history: DataFrame,
    images: DataFrame,
) -> DataFrame:
    """Return the number of rows checked and violations found for each integrity rule."""
    with_names = with_member_names(
        with_location_names(listings, counties, localities), lookups, *LOOKUP_DIMENSIONS
    )
    dangling_checks = [
        F.col(f"{name}_id").isNotNull() & F.col(name).isNull()
        for name in LOOKUP_DIMENSIONS
    ]
    counts_by_rule = {
        "locality_without_county": _count_orphans(localities, counties, "county_id"),
        "locality_twice": _count_violations(
            localities, F.count("*") - F.count_distinct("county_id", "city")
        ),
        "listing_without_dimension": _count_violations(
            with_names, F.count_if(reduce(or_, dangling_checks, F.col("city").isNull()))
        ),
        "listing_without_landing_row": _count_orphans(listings, landed, "fingerprint"),
        "listing_twice": _count_violations(
            listings, F.count("fingerprint") - F.count_distinct("fingerprint")
        ),
        "listing_without_history": _count_orphans(listings, history, "listing_id"),
        "processed_without_listing": _count_orphans(
            landed, listings, "fingerprint", among="processed"
        ),
        "history_without_listing": _count_orphans(history, listings, "listing_id"),
        "image_without_listing": _count_orphans(images, listings, "listing_id"),
    }
    return reduce(
        DataFrame.union,
        [
            counts.select(F.lit(rule).alias("rule"), "*")
            for rule, counts in counts_by_rule.items()
        ],
    )


def _count_violations(df: DataFrame, violation_count: Column) -> DataFrame:
    return df.agg(F.count("*").alias("checked"), violation_count.alias("violations"))


def _count_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, among: str = "true"
) -> DataFrame:
    """Count the rows that match the SQL predicate ``among`` and whose ``key`` is missing from ``parent_df``.

    Both sides are reduced to one row per key before the join.
    """
    key_counts = child_df.groupBy(key).agg(
        F.count("*").alias("rows"), F.count_if(F.expr(among)).alias("bound")
    )
    joined = key_counts.join(
        parent_df.select(key).distinct().withColumn("found", F.lit(True)), key, "left"
    )
    orphan_count = F.when(F.col("found").isNull(), F.col("bound"))
    return joined.agg(
        F.sum("rows").alias("checked"), F.sum(orphan_count).alias("violations")
    ).fillna(0)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history periods that are reversed, overlap, leave gaps, are unclosed, or are inconsistent with the listing.

    Returns one row per history row and ``problem``; valid rows are omitted. A zero-length period, as produced
    by a same-day change, is valid.
    """
    return find_history_problems(
        *read_tables(spark, data_dir, "listing_history", "listings")
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse for key uniqueness, referential integrity and load completeness.

    Parquet enforces none of these constraints. Every rule has a row, so a valid warehouse reports zero
    ``violations`` for each.
    """
    return count_integrity_violations(*read_tables(spark, data_dir, *WAREHOUSE_SCHEMAS))

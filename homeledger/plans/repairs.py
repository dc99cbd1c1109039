"""Repair the problems found by the audits. The originals of removed or modified rows are quarantined."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.dimensions import with_member_names
from homeledger.operators.history import group_history_by_listing
from homeledger.operators.skew import broadcast_if_small, join_summary
from homeledger.plans.quarantine import UNREPAIRED_HISTORY
from homeledger.reports.audits import find_history_problems
from homeledger.session import run_concurrently
from homeledger.sources.schemas import (
    ACTIVE,
    INACTIVE,
    LOOKUP_DIMENSIONS,
    SUPERSEDED,
    get_column_names,
)
from homeledger.sources.warehouse import Warehouse

ORPHAN = "orphan"
DUPLICATE = "duplicate"
RELINKED = "relinked"
CLEARED = "cleared"
REQUEUED = "requeued"
REPAIR_LOG = "repair_log"

_PERIOD_COLUMNS = ["price", "status", "valid_from", "valid_to"]


def repair_timelines(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each history row's repaired period as ``mended``, which is null after the listing's first inactive row.

    ``history`` must contain all rows of each listing it covers.
    """
    start = F.col("valid_from")
    status = F.col("status")
    annotated = group_history_by_listing(history).annotate(
        history,
        previous=["history_id"],
        sums_before={"closings": (status == INACTIVE).cast("int")},
        highest_before={"reached": start},
    )
    remaining = annotated.filter(F.col("closings") == 0).withColumn(
        "starts_on", F.greatest(start, "reached")
    )
    successors = remaining.select(
        "previous.history_id", F.col("starts_on").alias("ends_on")
    ).dropna()
    prices = listings.select("listing_id", F.col("price").alias("listing_price"))

    def build_period(*values: Column) -> Column:
        return F.struct(
            *[value.alias(name) for name, value in zip(_PERIOD_COLUMNS, values)]
        )

    last_end = F.when(status != ACTIVE, F.greatest("valid_to", "starts_on"))
    last_period = build_period(
        F.coalesce("listing_price", "price"), status, F.col("starts_on"), last_end
    )
    superseded_period = build_period(
        F.col("price"), F.lit(SUPERSEDED), F.col("starts_on"), F.col("ends_on")
    )
    repaired = remaining.join(successors, "history_id", "left").join(
        prices, "listing_id", "left"
    )
    repaired = repaired.select(
        "history_id",
        F.when(F.col("ends_on").isNull(), last_period)
        .otherwise(superseded_period)
        .alias("mended"),
    )
    return history.join(repaired, "history_id", "left")


def repair_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the timeline of every listing flagged by ``audit_history``.

    The inactive status is terminal, so later rows are removed. No period starts before an earlier one, each ends
    where the next starts, and the last takes the listing's price. Returns every stored row with its current values,
    or its original values if its ``change`` is 'removed'.
    """
    warehouse = Warehouse(spark, output_dir).start_from(
        data_dir, "listing_history", "listings"
    )
    history = warehouse.read("listing_history")
    listings = warehouse.read("listings")
    repaired = F.col("mended")
    change_type = F.when(repaired.isNull(), "removed").when(
        ~repaired.eqNullSafe(F.struct(*_PERIOD_COLUMNS)), "repaired"
    )
    with warehouse.transaction():
        affected_ids = (
            find_history_problems(history, listings).select("listing_id").distinct()
        )
        affected_history = warehouse.stage(
            join_summary(history, affected_ids, ["listing_id"], "left_semi")
        )
        changed_rows = (
            repair_timelines(affected_history, listings)
            .withColumn("change", change_type)
            .dropna(subset="change")
        )
        changes, change_count = warehouse.append(UNREPAIRED_HISTORY, changed_rows)

        updates = {
            name: F.when(repaired.isNotNull(), repaired[name]).otherwise(F.col(name))
            for name in _PERIOD_COLUMNS
        }
        updated_history = history.join(
            changes.select("history_id", repaired, "change"), "history_id", "left"
        ).withColumns(updates)
        updated_history = updated_history.fillna("none", "change").select(
            *history.columns, "change"
        )
        if change_count:
            warehouse.rewrite(
                "listing_history",
                updated_history.filter(F.col("change") != "removed").drop("change"),
            )
        warehouse.report("repair history", changed_rows=change_count)
    return updated_history


def _with_match_flag(
    df: DataFrame, reference_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``reference_df``."""
    reference_keys = (
        reference_df.select(key).distinct().withColumn(flag_column, F.lit(True))
    )
    return join_summary(df, reference_keys, [key], "left").fillna(False, flag_column)


def plan_locality_repairs(localities: DataFrame, counties: DataFrame) -> DataFrame:
    """Flag orphaned and duplicate localities in ``action``, and add the ``kept_id`` that replaces each duplicate."""
    natural_key = ["county_id", "city"]
    canonical_ids = localities.groupBy(*natural_key).agg(
        F.min("locality_id").alias("first_id")
    )
    annotated = join_summary(
        _with_match_flag(localities, counties, "county_id", "has_parent"),
        canonical_ids,
        natural_key,
    )
    return _with_repair_action(annotated, "locality_id")


def plan_listing_repairs(
    listings: DataFrame,
    locality_plan: DataFrame,
    lookups: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Flag orphaned and duplicate listings, and add their repaired foreign keys as ``ids``.

    ``locality_plan`` is the result of ``plan_locality_repairs``, and ``action`` and ``kept_id`` have the same meaning
    here. ``relinked`` holds the new locality id, if any, and ``cleared`` flags dangling lookup ids set to null.
    """
    locality_mapping = locality_plan.filter("has_parent").select(
        "locality_id", "has_parent", F.col("kept_id").alias(RELINKED)
    )
    with_locality = listings.join(
        broadcast_if_small(locality_mapping), "locality_id", "left"
    ).fillna(False, "has_parent")
    candidates = _with_match_flag(
        with_locality.filter("has_parent").dropna(subset="fingerprint"),
        history,
        "listing_id",
        "has_history",
    )
    canonical_id = F.min(F.struct(~F.col("has_history"), "listing_id"))[
        "listing_id"
    ].alias("first_id")
    annotated = join_summary(
        with_locality,
        candidates.groupBy("fingerprint").agg(canonical_id),
        ["fingerprint"],
        "left",
    )

    with_names = with_member_names(
        _with_repair_action(annotated, "listing_id"), lookups, *LOOKUP_DIMENSIONS
    )
    dangling_checks = {
        f"{name}_id": F.col(f"{name}_id").isNotNull() & F.col(name).isNull()
        for name in LOOKUP_DIMENSIONS
    }
    repaired_ids = {
        id_column: F.when(~is_dangling, F.col(id_column))
        for id_column, is_dangling in dangling_checks.items()
    }
    repaired_ids["locality_id"] = F.coalesce(RELINKED, "locality_id")
    repair_columns = [
        "action",
        "kept_id",
        RELINKED,
        reduce(or_, dangling_checks.values()).alias(CLEARED),
    ]
    ids = F.struct(*[value.alias(name) for name, value in repaired_ids.items()])
    return listings.join(
        with_names.select("listing_id", *repair_columns, ids.alias("ids")), "listing_id"
    )


def _with_repair_action(df: DataFrame, id_column: str) -> DataFrame:
    is_duplicate = F.col("has_parent") & (F.col(id_column) != F.col("first_id"))
    action = F.when(~F.col("has_parent"), ORPHAN).when(is_duplicate, DUPLICATE)
    return df.withColumns(
        {"action": action, "kept_id": F.when(is_duplicate, F.col("first_id"))}
    )


def _build_log_entries(
    table: str, df: DataFrame, action: Column | str, kept_id: Column | None = None
) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(get_column_names(table)[0]).cast("string").alias("row_key"),
        F.lit(action).alias("action"),
        F.lit(kept_id).cast("bigint").alias("kept_id"),
    )


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the uniqueness and referential integrity that ``audit_warehouse`` checks, in one transaction.

    Deduplicates localities and listings, removes orphaned rows, sets dangling lookup ids to null, and resets
    incompletely loaded landing rows to pending. Removed rows are quarantined in ``removed_<table>``. Returns
    one row per affected row and ``action``.
    """
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    read = warehouse.read
    is_retained = F.col("action").isNull()
    action = F.col("action")
    kept_id = F.col("kept_id")

    def apply_repairs(
        table: str, plan: DataFrame, repaired: DataFrame | None = None
    ) -> DataFrame:
        removed = warehouse.append(
            f"removed_{table}",
            plan.filter(~is_retained).select(*get_column_names(table), action, kept_id),
        )
        if removed.count or repaired is not None:
            warehouse.rewrite(
                table,
                (plan.filter(is_retained) if repaired is None else repaired).select(
                    get_column_names(table)
                ),
            )
        return _build_log_entries(table, removed.rows, action, kept_id)

    def remove_orphans(table: str) -> DataFrame:
        annotated = _with_match_flag(
            read(table), valid_listings, "listing_id", "has_parent"
        ).withColumn("first_id", F.col("listing_id"))
        return apply_repairs(table, _with_repair_action(annotated, "listing_id"))

    def requeue_incomplete_loads(history: DataFrame) -> DataFrame:
        loaded_listings = _with_match_flag(
            valid_listings, history, "listing_id", "has_history"
        ).filter("has_history")
        raw_listings = _with_match_flag(
            read("raw_listings"), loaded_listings, "fingerprint", "is_loaded"
        )
        requeued = warehouse.stage(
            raw_listings.filter(F.col("processed") & ~F.col("is_loaded")).select(
                "fingerprint"
            )
        )
        if not requeued.isEmpty():
            updated = raw_listings.withColumn(
                "processed", F.col("processed") & F.col("is_loaded")
            )
            warehouse.rewrite(
                "raw_listings", updated.select(get_column_names("raw_listings"))
            )
        return _build_log_entries("raw_listings", requeued, REQUEUED)

    with warehouse.transaction():
        # Record the id high-water marks first so that the ids of removed rows are never reused.
        warehouse.last_ids()
        locality_plan = warehouse.stage(
            plan_locality_repairs(read("localities"), read("counties"))
        )
        listing_plan = warehouse.stage(
            plan_listing_repairs(
                read("listings"),
                locality_plan,
                read("lookups"),
                read("listing_history"),
            )
        )
        repaired_ids = {
            name: F.col("ids")[name] for name in listing_plan.select("ids.*").columns
        }
        valid_listings = listing_plan.filter(is_retained).withColumns(repaired_ids)
        ids_unchanged = valid_listings.filter(
            F.col(RELINKED).isNotNull() | F.col(CLEARED)
        ).isEmpty()
        log_entries = run_concurrently(
            spark,
            partial(requeue_incomplete_loads, read("listing_history")),
            partial(apply_repairs, "localities", locality_plan),
            partial(
                apply_repairs,
                "listings",
                listing_plan,
                None if ids_unchanged else valid_listings,
            ),
            *[
                partial(remove_orphans, table)
                for table in ("listing_history", "listing_images")
            ],
        )
        log_entries.append(
            _build_log_entries(
                "listings",
                listing_plan.dropna(subset=RELINKED),
                RELINKED,
                F.col(RELINKED),
            )
        )
        log_entries.append(
            _build_log_entries("listings", valid_listings.filter(CLEARED), CLEARED)
        )
        return warehouse.publish(REPAIR_LOG, reduce(DataFrame.unionByName, log_entries))

"""Correct stored history with late-arriving checks and keep an audit log of the changes."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators.corrections import compare_histories
from homeledger.operators.history import with_versions
from homeledger.operators.keys import filter_by_batch_keys
from homeledger.plans.refreshing import REFRESH_TABLES, replay_days
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse

CORRECTED_PERIODS = "corrected_periods"


def correct_history(
    warehouse: Warehouse, late_observations: DataFrame, ignore_errors: bool = False
) -> DataFrame:
    """Apply observations from any date and return the periods that were added, removed or changed.

    These periods are also appended to corrected_periods in the same transaction that updates history and prices.
    """
    with warehouse.transaction():
        previous_history = warehouse.read("listing_history")
        changed_listings = replay_days(warehouse, late_observations, ignore_errors)
        histories = [
            filter_by_batch_keys(df, changed_listings, ["listing_id"])
            for df in (previous_history, warehouse.read("listing_history"))
        ]
        corrections, count = warehouse.append(
            CORRECTED_PERIODS, compare_histories(*map(with_versions, histories))
        )
        if count:
            warehouse.report("late checks", corrected_periods=count)
    return corrections


def apply_late_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
) -> DataFrame:
    """Apply the observations in ``data_dir`` to the history in ``output_dir`` and return the changed periods.

    History and prices are recomputed as if the checks had arrived on time. A late check may therefore supersede one
    from the same day or reopen a closed listing, and checks that originally had no effect may now apply. Periods before
    a listing's first change keep their IDs, and reapplying the same checks is idempotent.
    """
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    return correct_history(
        warehouse, read_table(spark, data_dir, "observations"), ignore_errors
    )

"""Fault-injection drill that verifies, on real data and storage, that a run can restart after failing midway."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.plans.runs import run_pipeline, table_sizes
from homeledger.plans.scraping import read_crawl
from homeledger.sources.store import WriteResult
from homeledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised to abort the first run of the recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """Warehouse that fails during normalization, after writing dimensions and listings but before history."""

    def insert(self, table: str, rows: DataFrame, order: Sequence[str]) -> WriteResult:
        if table == "listing_history":
            raise InjectedFailure(f"stopped before writing {table}")
        return super().insert(table, rows, order)


def resume_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Abort the daily run between two table writes, restart it, then rerun it.

    Returns each table's row counts, as visible to a new reader, after each of the three runs.
    """
    crawl = read_crawl(spark, data_dir)
    failing_warehouse = FaultInjectingWarehouse(spark, output_dir).complete_from(
        data_dir
    )
    try:
        run_pipeline(failing_warehouse, *crawl)
    except InjectedFailure as exc:
        log.error(
            "the run in %s failed and will be restarted: %s",
            failing_warehouse.root,
            exc,
        )

    def snapshot_table_sizes(phase: str) -> DataFrame:
        sizes = table_sizes(Warehouse(spark, failing_warehouse.root))
        return sizes.select(
            F.lit(phase).alias("moment"), "table_name", "row_count", "open_rows"
        )

    snapshots = [snapshot_table_sizes("stopped")]
    for phase in ("resumed", "repeated"):
        run_pipeline(Warehouse(spark, failing_warehouse.root), *crawl)
        snapshots.append(snapshot_table_sizes(phase))
    return reduce(DataFrame.unionByName, snapshots)

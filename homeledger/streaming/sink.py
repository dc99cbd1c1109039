"""Exactly-once micro-batch writes to a table store.

These streams need unbounded state: fingerprints are deduplicated across all history, and late rows are
always accepted. No watermark could evict that state, so it is kept in the output tables instead
of Spark's state store. This also allows partial aggregation and skew handling, which streaming
deduplication lacks.
"""

import json
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.keys import (
    last_per_key,
    filter_new_rows,
    filter_by_batch_keys,
)
from homeledger.sources.layouts import parse_range_folder
from homeledger.sources.store import TableStore

# When a table, or one of its id ranges, exceeds this many folders, the smaller half are compacted into one.
MAX_FOLDERS = 12


def build_exactly_once_writer(
    stream_df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` on each micro-batch in a single transaction.

    The caller sets the trigger and starts the query. Spark replays a batch if the query stopped between
    the store's commit and its own. The batch id is committed with the tables, so replays are skipped.
    """
    last_batch_key = f"last_batch.{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.marks.get(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of {stream_name} is behind the tables in {store.root}; was it replaced?"
            )
        if batch_id > last_batch_id:
            with store.transaction():
                process_batch(batch_df)
                for table in store.tables:
                    compact_batches(store, table)
                store.marks[last_batch_key] = batch_id

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{stream_name}"
    )


def compact_batches(
    store: TableStore,
    table: str,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact small batch folders to bound the folder count. ``deduplicate`` may drop rows superseded within them."""
    row_counts = store.row_counts(table)
    folders_by_range = defaultdict(list)
    for folder in sorted(row_counts, key=row_counts.get):
        folders_by_range[parse_range_folder(folder)[1]].append(folder)
    groups_to_compact = [
        folders for folders in folders_by_range.values() if len(folders) > MAX_FOLDERS
    ]
    if small_folders := [
        folder
        for folders in groups_to_compact
        for folder in folders[: len(folders) // 2 + 1]
    ]:
        merged_df = store.spark.read.schema(store.read(table).schema).parquet(
            *small_folders
        )
        store.append(
            table,
            deduplicate(merged_df) if deduplicate else merged_df,
            instead_of=small_folders,
        )


def unseen(
    store: TableStore,
    table: str,
    df: DataFrame,
    keys: list[str],
    day_column: str | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in the table. ``df`` must be unique on ``keys``.

    Pass ``day_column`` if duplicates always share a date, to compare only against stored rows for the batch's dates.
    The result is then sorted by date within partitions, so Spark can skip other dates using Parquet statistics.
    """
    existing_df = store.read(table)
    if not day_column:
        return filter_new_rows(store.stage(df), existing_df, keys)
    observation = Observation()
    staged_df = store.stage(
        df.observe(observation, F.to_json(F.collect_set(day_column)).alias("days"))
    )
    same_days_df = existing_df.filter(
        F.col(day_column).isin(
            *map(date.fromisoformat, json.loads(observation.get["days"]))
        )
    )
    return filter_new_rows(staged_df, same_days_df, keys).sortWithinPartitions(
        day_column
    )


def append_new_rows(
    store: TableStore,
    table: str,
    df: DataFrame,
    keys: list[str],
    day_column: str | None = None,
) -> DataFrame:
    """Append and return the rows whose keys are not already in the table."""
    return store.append(table, unseen(store, table, df, keys, day_column)).rows


def newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest row for each key in a table maintained by ``upsert_rows``."""
    return last_per_key(versions, keys, ["version"])


def upsert_rows(
    store: TableStore,
    table: str,
    updates_df: DataFrame,
    keys: list[str],
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a new version for each key in ``updates_df``, using ``merge`` to combine its updates and current row."""
    current_df = newest(
        filter_by_batch_keys(store.read(table), updates_df, keys), keys
    ).select(updates_df.columns)
    merged_df = merge(current_df.unionByName(updates_df)).withColumn(
        "version", F.lit(store.version + 1).cast("bigint")
    )
    store.append(table, merged_df)
    compact_batches(store, table, partial(newest, keys=keys))

"""A table store for the seven warehouse tables and their id sequences.

Listings and history are range-partitioned by listing id, so an update rewrites only the affected partitions. Landing
rows and listings can optionally be bucketed by fingerprint, the join key used by every load.
"""

import threading
from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.keys import with_new_ids
from homeledger.session import run_concurrently
from homeledger.sources.files import SharedPath
from homeledger.sources.layouts import Layout, parse_range_folder
from homeledger.sources.schemas import (
    ACTIVE,
    LOOKUP_DIMENSIONS,
    WAREHOUSE_SCHEMAS,
    get_column_names,
)
from homeledger.sources.store import TableStore, WriteResult

# Match finalized rows. These move to an archive table, which is rewritten only for repairs and late observations.
_ARCHIVE_PREDICATES = {
    "raw_listings": "processed",
    "listing_history": f"status <> '{ACTIVE}'",
}

# Foreign key columns that reference lookups.member_id.
_MEMBER_COLUMNS = {f"{dimension}_id": "member_id" for dimension in LOOKUP_DIMENSIONS}


def _archive_table_name(table: str) -> str:
    return f"{table}_archive"


_RANGE_PARTITIONED_TABLES = (
    "listings",
    "listing_history",
    _archive_table_name("listing_history"),
)
_BUCKETED_TABLES = ("listings", "raw_listings", _archive_table_name("raw_listings"))

BUCKETS = "fingerprint_buckets"
ROWS_PER_BUCKET = 2**23
MIN_BUCKETS = 4
MAX_BUCKETS = 2**15
# Rebucket the tables once the required bucket count has grown by this factor.
BUCKET_GROWTH = 4


class TableSlice(NamedTuple):
    """A subset of a table's folders and their rows. Can be rewritten concurrently with other writes to the table."""

    table: str
    folders: list[str]
    rows: DataFrame


class Warehouse(TableStore):
    """Table store for the landing table, dimensions, listings, history and images."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root)
        self._marks_lock = threading.Lock()
        if any(f"{table}_revisions" in self.tables for table in WAREHOUSE_SCHEMAS):
            raise RuntimeError(
                f"{self.root} has unapplied revisions; run `compact` with the version that wrote them"
            )

    def start_from(self, data_dir: str, *tables: str) -> Self:
        """Initialize any of ``tables`` that don't exist yet from ``data_dir``.

        ``data_dir`` is either a folder of ``<table>.parquet`` files or the root of another warehouse.
        """
        source = Warehouse(self.spark, data_dir)
        with self.transaction():
            for table in [table for table in tables if table not in self.tables]:
                self.marks["has_unknown_ids"] = True
                self._raise_last_ids(source.marks.get("last_ids", {}).items())
                if table not in source.tables:
                    self.link(
                        table, WAREHOUSE_SCHEMAS[table], f"{data_dir}/{table}.parquet"
                    )
                for physical_table in source.parts(table):
                    self.borrow(physical_table, source)
        return self

    def complete_from(self, data_dir: str) -> Self:
        """Ensure all seven tables exist. Missing ones are linked from ``data_dir`` if available, or created empty."""
        files = SharedPath(self.spark, data_dir).names()
        source_tables = TableStore(self.spark, data_dir).tables
        available = [
            table
            for table in WAREHOUSE_SCHEMAS
            if table in source_tables or f"{table}.parquet" in files
        ]
        with self.transaction():
            self.start_from(data_dir, *available)
            self.create_missing_tables()
        return self

    def create_missing_tables(self) -> list[str]:
        """Create each missing table with its schema and no rows, and return their names."""
        return self.declare(WAREHOUSE_SCHEMAS)

    def read(self, table: str) -> DataFrame:
        """Read the table, including archived rows."""
        if _archive_table_name(table) not in self.tables:
            return super().read(table)
        return self._scan(
            table, *self._sizes(table), *self._sizes(_archive_table_name(table))
        )

    def parts(self, table: str) -> list[str]:
        """Return the physical names of the table and its archive, omitting any that don't exist."""
        return [
            name for name in (table, _archive_table_name(table)) if name in self.tables
        ]

    def read_unsettled(self, table: str) -> DataFrame:
        """Read the unarchived rows, which include at least all pending landing rows or all active history rows."""
        return super().read(table)

    def read_ranges(self, table: str, ranges: Collection[int]) -> DataFrame:
        """Read the table and archive partitions covering the listing id ``ranges``. May include other rows."""
        return self._scan(
            table,
            *self._holding(table, ranges),
            *self._holding(_archive_table_name(table), ranges),
        )

    def layout(self, table: str) -> Layout:
        num_buckets = self.marks.get(BUCKETS, 0) if table in _BUCKETED_TABLES else 0
        max_id = self.marks.get("last_ids", {}).get("listing_id", 0)
        range_key = "listing_id" if table in _RANGE_PARTITIONED_TABLES else None
        bucket_key = "fingerprint" if num_buckets else None
        return Layout(range_key, bucket_key, num_buckets, max_id)

    def bucket_by_fingerprint(
        self, num_buckets: int | None = None, archive: bool = False
    ) -> None:
        """Bucket landing rows and listings by fingerprint. All later writes preserve the bucketing.

        By default ``num_buckets`` is derived from the table size, and this is a no-op while the current count suffices.
        With ``archive``, processed landing rows go directly to the archive so the next load doesn't have to move them.
        """
        current_buckets = self.marks.get(BUCKETS, 0)
        if num_buckets is None:
            required_buckets = self.read("raw_listings").count() // ROWS_PER_BUCKET
            target_buckets = min(
                max(2 ** required_buckets.bit_length(), MIN_BUCKETS), MAX_BUCKETS
            )
            num_buckets = (
                target_buckets
                if target_buckets >= BUCKET_GROWTH * current_buckets
                else current_buckets
            )
        if num_buckets != current_buckets:
            with self.transaction():
                self.create_missing_tables()
                self.last_ids()
                tables = {
                    table: self.read_unsettled(table)
                    for table in _BUCKETED_TABLES
                    if table in self.tables
                }
                if archive:
                    raw_df = self.read("raw_listings")
                    is_final = F.expr(_ARCHIVE_PREDICATES["raw_listings"]).eqNullSafe(
                        True
                    )
                    tables["raw_listings"] = raw_df.filter(~is_final)
                    tables[_archive_table_name("raw_listings")] = raw_df.filter(
                        is_final
                    )
                self.marks[BUCKETS] = num_buckets
                run_concurrently(
                    self.spark,
                    *[partial(self.replace, table, df) for table, df in tables.items()],
                )

    def rewrite(self, table: str, df: DataFrame) -> WriteResult:
        """Replace the table's contents with ``df`` and drop its archive."""
        result = self.replace(table, df)
        self.forget(_archive_table_name(table))
        return result

    def take_over(self, table: str, df: DataFrame) -> WriteResult:
        """Like ``rewrite``, but for rows with externally assigned ids."""
        result = self.rewrite(table, df)
        self.marks["has_unknown_ids"] = True
        return result

    def excerpt(
        self, table: str, ranges: Collection[int], archived: bool = False
    ) -> TableSlice | None:
        """Return the table or archive slice that may contain listings in ``ranges``, or None if no folder matches."""
        name = _archive_table_name(table) if archived else table
        folders = self._holding(name, ranges)
        return (
            TableSlice(
                name, list(map(self._locate, folders)), self._scan(name, *folders)
            )
            if folders
            else None
        )

    def update(self, table_slice: TableSlice, df: DataFrame) -> WriteResult:
        """Replace the rows in ``table_slice`` with ``df``."""
        return self.append(table_slice.table, df, instead_of=table_slice.folders)

    def settle(
        self, table: str, df: DataFrame, instead_of: Sequence[str] | None = None
    ) -> list[WriteResult]:
        """Replace all unarchived folders, or only those in ``instead_of``, with ``df``, archiving finalized rows.

        Return the write results for the archived rows and the remaining rows, in that order.
        """
        is_final = F.expr(_ARCHIVE_PREDICATES[table])
        replaced = self.folders(table) if instead_of is None else instead_of
        return run_concurrently(
            self.spark,
            lambda: self.append(_archive_table_name(table), df.filter(is_final)),
            lambda: self.append(table, df.filter(~is_final), replaced),
        )

    def insert(self, table: str, df: DataFrame, order_by: Sequence[str]) -> WriteResult:
        """Append ``df`` with new surrogate keys. ``order_by`` must uniquely identify a row, as in ``with_new_ids``."""
        columns = get_column_names(table)
        id_column, last_ids = columns[0], self.last_ids()
        df_with_ids = with_new_ids(
            df, id_column, last_ids.get(id_column, 0), order_by
        ).select(columns)
        id_metrics = Observation()
        result = self.append(
            table, df_with_ids.observe(id_metrics, F.max(id_column).alias("last"))
        )
        if result.count:
            last_ids[id_column] = id_metrics.get["last"]
        return result

    def last_ids(self) -> dict[str, int]:
        """Return the high-water mark of each id sequence, computed once and then stored with each commit.

        Foreign keys are included so that a new row never gets an id that orphaned rows already reference.
        """
        with self._marks_lock:
            if self.marks.get("has_unknown_ids", True):
                id_tables = [
                    table
                    for table in WAREHOUSE_SCHEMAS
                    if table in self.tables and table != "raw_listings"
                ]
                self._raise_last_ids(
                    reduce(
                        DataFrame.unionByName, map(self._highest_ids, id_tables)
                    ).collect()
                )
                self.marks["has_unknown_ids"] = False
            return self.marks["last_ids"]

    def _holding(self, table: str, ranges: Collection[int]) -> list[str]:
        """Return the folders covering ``ranges``, plus unpartitioned folders, which are partitioned when rewritten."""
        folders = self._sizes(table) if ranges and table in self.tables else []
        id_ranges = {folder: parse_range_folder(folder)[1] for folder in folders}
        return [
            folder
            for folder, ids in id_ranges.items()
            if ids is None or any(start in ids for start in ranges)
        ]

    def _raise_last_ids(self, max_ids: Iterable[tuple[str, int | None]]) -> None:
        """Advance the id high-water marks. They never decrease, so ids of deleted rows are not reused."""
        last_ids = self.marks.setdefault("last_ids", {})
        for column, max_id in max_ids:
            sequence_name = _MEMBER_COLUMNS.get(column, column)
            last_ids[sequence_name] = max(last_ids.get(sequence_name, 0), max_id or 0)

    def _highest_ids(self, table: str) -> DataFrame:
        id_columns = [
            column for column in get_column_names(table) if column.endswith("_id")
        ]
        max_ids = self.read(table).agg(
            *[F.max(column).alias(column) for column in id_columns]
        )
        return max_ids.unpivot([], id_columns, "column", "value")

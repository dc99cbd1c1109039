"""Parquet tables with atomic multi-table commits.

Spark commits one folder at a time, but a load changes up to seven tables. Every write therefore goes
to a new folder, and a small JSON manifest, written last, lists the folders that make up each table::

    <root>/<table>/<unique name>/part-*.parquet
    <root>/_commits/0000000007.json

A table is the union of its folders. Readers use the latest commit file, so they never see partial output
from a failed job. Nothing is overwritten or deleted. Each location supports only one writer at a time.
"""

import copy
import json
import logging
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from homeledger.session import run_concurrently
from homeledger.sources.files import SharedPath
from homeledger.sources.layouts import Layout, parse_range_folder
from homeledger.sources.scratch import ScratchSpace, new_folder

log = logging.getLogger(__name__)

_WRITTEN_FOLDER = re.compile(r"/[0-9]{10}-[0-9a-f]{32}$")


class WriteResult(NamedTuple):
    """The rows from a single write, read back from storage, and their count."""

    rows: DataFrame
    count: int


class TableStore:
    """The tables under ``root`` as of the latest commit, plus this instance's uncommitted changes.

    ``root`` defaults to a new path under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_folder(spark, "output")).rstrip("/")
        self.version = self._last_version()
        self._state = {"tables": {}, "marks": {}, "counts": {}}
        if self.version:
            self._state = json.loads(self._commit_file(self.version).read_text())
        self._scratch: ScratchSpace | None = None
        self._folders_lock = threading.Lock()

    @property
    def tables(self) -> list[str]:
        return list(self._state["tables"])

    @property
    def marks(self) -> dict[str, Any]:
        """Small JSON metadata values committed with the tables, such as job progress."""
        return self._state["marks"]

    @property
    def counts(self) -> dict[str, dict[str, float | None]]:
        """Metrics from the latest run of each stage."""
        return self._state["counts"]

    def read(self, table: str) -> DataFrame:
        if table not in self.tables:
            raise LookupError(f"there is no table {table} in {self.root}")
        return self._scan(table, *self._sizes(table))

    def layout(self, table: str) -> Layout:
        return Layout()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically on exit. Nested blocks join the outer transaction."""
        if self._scratch:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._scratch = scratch = ScratchSpace(self.spark)
        try:
            yield
            if self._state != previous_state:
                self._commit_file(self.version + 1).create_text(
                    json.dumps(self._state, indent=1)
                )
                self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._scratch = None
            scratch.clear()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse across writes. The staged data is deleted when the transaction ends."""
        self._require_transaction()
        return self._scratch.keep(df)

    def link(self, table: str, schema: str, *locations: str) -> None:
        """Initialize a table from external Parquet files, which are never copied or modified."""
        paths = [SharedPath(self.spark, location) for location in locations]
        if missing := [path.uri() for path in paths if not path.exists()]:
            raise FileNotFoundError(*missing)
        self._restart(table, schema, dict.fromkeys(path.uri() for path in paths))

    def borrow(self, table: str, source: "TableStore") -> None:
        """Shallow-clone the current version of a table from ``source``, without copying its files."""
        self.link(
            table, source._state["tables"][table]["schema"], *source.folders(table)
        )

    def declare(self, schemas: Mapping[str, str]) -> list[str]:
        """Create an empty table for each entry in ``schemas`` that doesn't exist yet, and return their names."""
        missing = [table for table in schemas if table not in self.tables]
        empty_dfs = {
            table: self.spark.createDataFrame([], schemas[table]).limit(0)
            for table in missing
        }
        with self.transaction():
            run_concurrently(
                self.spark,
                *[
                    partial(self.replace, table, df, Layout())
                    for table, df in empty_dfs.items()
                ],
            )
        return missing

    def replace(
        self, table: str, df: DataFrame, layout: Layout | None = None
    ) -> WriteResult:
        """Replace the table's contents with ``df``."""
        new_folders = self._write(table, df, layout or self.layout(table))
        self._restart(
            table,
            ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes),
            new_folders,
        )
        return WriteResult(self._scan(table, *new_folders), sum(new_folders.values()))

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a single table in a transaction and return its new contents."""
        with self.transaction():
            return self.replace(table, df).rows

    def append(
        self, table: str, df: DataFrame, instead_of: Sequence[str] = ()
    ) -> WriteResult:
        """Append ``df`` to the table, creating it if needed. Existing files are not modified.

        Any of the table's ``folders`` listed in ``instead_of`` are removed from the manifest.
        """
        if table not in self.tables:
            return self.replace(table, df)
        new_folders = self._write(table, df, self.layout(table))
        replaced = set(instead_of)
        row_count = sum(new_folders.values())
        with self._folders_lock:
            retained = {
                name: count
                for name, count in self._sizes(table).items()
                if self._locate(name) not in replaced
            }
            self._state["tables"][table]["folders"] = (
                retained | new_folders if row_count or not retained else retained
            )
        return WriteResult(self._scan(table, *new_folders), row_count)

    def forget(self, table: str) -> None:
        """Drop the table from the manifest if it exists."""
        self._require_transaction()
        self._state["tables"].pop(table, None)

    def compact(self, table: str) -> None:
        """Rewrite the table as one folder of evenly sized files."""
        self.replace(table, self._scan(table, *self._sizes(table)).hint("rebalance"))

    def folders(self, table: str) -> list[str]:
        """Return the table's data paths, which external tools can read directly."""
        return list(map(self._locate, self._sizes(table)))

    def row_counts(self, table: str) -> dict[str, int]:
        """Return the row count for each of the table's ``folders``, excluding linked ones."""
        return {
            self._locate(name): count
            for name, count in self._sizes(table).items()
            if count is not None
        }

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced tables and failed runs. Safe to delete when no job or reader is active."""
        referenced = {
            parse_range_folder(folder)[0]
            for table in self.tables
            for folder in self.folders(table)
        }
        parents = [
            f"{self.root}/{name}" for name in SharedPath(self.spark, self.root).names()
        ]
        existing = [
            f"{parent}/{name}"
            for parent in parents
            for name in SharedPath(self.spark, parent).names()
        ]
        return [
            folder
            for folder in existing
            if _WRITTEN_FOLDER.search(folder) and folder not in referenced
        ]

    def report(self, stage: str, **counts: float | None) -> None:
        """Log a stage's row counts or data quality metrics and store them in the commit."""
        self._require_transaction()
        log.info("%s in %s: %s", stage, self.root, counts)
        self.counts[stage] = counts

    def _write(self, table: str, df: DataFrame, layout: Layout) -> dict[str, int]:
        self._require_transaction()
        folder = f"{table}/{self.version + 1:010d}-{uuid.uuid4().hex}"
        return {
            folder + suffix: count
            for suffix, count in layout.write(df, self._locate(folder)).items()
        }

    def _restart(self, table: str, schema: str, folders: dict[str, int | None]) -> None:
        self._require_transaction()
        self._state["tables"][table] = {
            "schema": " ".join(schema.split()),
            "folders": folders,
        }

    def _sizes(self, table: str) -> dict[str, int | None]:
        """Map each of the table's folders to its row count, or None for linked folders."""
        return self._state["tables"][table]["folders"]

    def _scan(self, table: str, *folders: str) -> DataFrame:
        schema = self._state["tables"][table]["schema"]
        layout = self.layout(table)
        if layout.bucketed_by and folders:
            return layout.read_buckets(self.spark, schema, self.root, folders)
        return self.spark.read.schema(schema).parquet(*map(self._locate, folders))

    def _locate(self, folder: str) -> str:
        """Resolve a manifest path. Linked files use URIs; managed folders are relative so the root can be moved."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda v: not self._commit_file(v).exists(),
        )

    def _require_transaction(self) -> None:
        if not self._scratch:
            raise RuntimeError(
                "tables can only be changed inside `with store.transaction():`"
            )

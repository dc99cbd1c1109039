"""Quarantine tables for the rows that a job skips, so that no data is dropped silently."""

from pyspark.sql import DataFrame

from homeledger.sources.store import TableStore, WriteResult

REJECTED_PAGES = "rejected_pages"
REJECTED_ADS = "rejected_ads"
INVALID_RECORDS = "invalid_records"
INVALID_PAGE_RECORDS = "invalid_page_records"
BROKEN_LINES = "broken_lines"
QUARANTINED_FILES = "quarantined_files"
FAILED_PAGES = "failed_pages"
SKIPPED_LISTINGS = "skipped_listings"
UNREPAIRED_HISTORY = "history_before_repair"


def quarantine_rows(
    store: TableStore, table: str, rows: DataFrame, key: str
) -> WriteResult:
    """Append ``rows`` to a quarantine table, skipping existing keys. ``rows`` must be unique on ``key``."""
    return store.append(
        table,
        (
            rows.join(store.read(table), key, "left_anti")
            if table in store.tables
            else rows
        ),
    )

"""Run the daily pipeline incrementally, so that cost scales with the new data in the crawl.

HTML parsing is by far the most expensive step, so each crawl file is parsed once and its results are stored by file ID:

- crawl_files tracks the parsed files and the run that parsed each one.
- parsed_pages holds each file's links, plus its earliest record and its failures per linked URL.
- parsed_probes holds each file's latest recheck per URL, and current_probes the latest across all files.

When a file is rewritten or removed, its rows are deleted. The tables therefore always match a full reparse of the
crawl, and a link from last week still joins to a detail page fetched today.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters
from homeledger.operators.keys import last_per_key, filter_by_batch_keys
from homeledger.operators.links import LINK_KEYS
from homeledger.operators.pages import parse_recheck_pages
from homeledger.operators.refresh import CHECK_ORDER
from homeledger.operators.scraping import earliest_per_link, parse_feed_pages
from homeledger.operators.skew import broadcast_if_small
from homeledger.plans.landing import ingest_read_feeds
from homeledger.plans.normalizing import normalize
from homeledger.plans.refreshing import as_observations, refresh
from homeledger.plans.runs import RUN_COLUMNS
from homeledger.plans.views import read_listing_summaries
from homeledger.session import run_concurrently
from homeledger.sources.crawl_files import list_crawl_files, read_crawl_files
from homeledger.sources.tables import read_table, table_locations
from homeledger.sources.warehouse import Warehouse

CRAWL_FILES = "crawl_files"
ADDED_LISTINGS = "added_listings"
PARSED_PAGES = "parsed_pages"
PARSED_PROBES = "parsed_probes"
CURRENT_PROBES = "current_probes"
FINISHED_RUNS = "finished_runs"
LAST_RUN_END = "last_run_end"


def run_on_new_files(
    warehouse: Warehouse,
    locations: Sequence[str],
    feeds: DataFrame,
    ignore_errors: bool = False,
    photo_filters: PhotoFilters = PHOTO_FILTERS,
) -> None:
    """Update the tables to match ``run_pipeline`` on the full crawl at ``locations``, committing after each stage.

    The next run resumes an interrupted one without reparsing any files. Loading and refreshing are skipped if
    neither the crawl nor the warehouse has changed since the last run finished.
    """
    run_number = warehouse.marks.get(FINISHED_RUNS, 0) + 1
    was_up_to_date = warehouse.marks.get(LAST_RUN_END) == [
        warehouse.version,
        ignore_errors,
    ]
    warehouse.bucket_by_fingerprint(archive=True)
    has_changes = (
        ingest_new_files(warehouse, locations, feeds, photo_filters, run_number)
        or not was_up_to_date
    )

    if has_changes:
        with warehouse.transaction():
            last_id = warehouse.last_ids()["listing_id"]
            normalize(warehouse)
            new_listings = warehouse.read("listings").filter(
                F.col("listing_id") > last_id
            )
            warehouse.append(
                ADDED_LISTINGS,
                new_listings.select("listing_id", F.lit(run_number).alias("added_in")),
            )

    with warehouse.transaction():
        if has_changes:
            refresh(
                warehouse, warehouse.read(CURRENT_PROBES), ignore_errors=ignore_errors
            )
        warehouse.marks.update(
            {
                FINISHED_RUNS: run_number,
                LAST_RUN_END: [warehouse.version + 1, ignore_errors],
            }
        )


def ingest_new_files(
    warehouse: Warehouse,
    locations: Sequence[str],
    feeds: DataFrame,
    photo_filters: PhotoFilters,
    run_number: int,
) -> bool:
    """Parse new and changed files and land their records in one transaction. Return whether the crawl changed.

    Parse results depend on the feeds and photo filters, so changing either causes every file to be reparsed.
    """
    spark = warehouse.spark
    settings = json.dumps(
        [
            feeds.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))).first()[0],
            photo_filters,
        ]
    )
    with warehouse.transaction():
        current_files = warehouse.stage(
            list_crawl_files(spark, locations, settings).withColumn(
                "run", F.lit(run_number)
            )
        )
        known_files = (
            warehouse.read(CRAWL_FILES)
            if CRAWL_FILES in warehouse.tables
            else current_files.limit(0)
        )
        new_files = current_files.join(known_files, "file_id", "left_anti")
        retired_files = known_files.join(current_files, "file_id", "left_anti")
        file_counts = run_concurrently(
            spark, current_files.count, new_files.count, retired_files.count
        )
        metrics = dict(zip(["files", "parsed_files", "retired_files"], file_counts))
        if (
            CRAWL_FILES in warehouse.tables
            and not metrics["parsed_files"] + metrics["retired_files"]
        ):
            warehouse.report("parse", run=run_number, **metrics, parsed_pages=0)
            return False

        pages = read_crawl_files(new_files, settings)
        retired_ids = broadcast_if_small(
            warehouse.stage(retired_files.select("file_id"))
        )
        page_count, *_ = run_concurrently(
            spark,
            pages.count,
            lambda: _land_changed_links(
                warehouse,
                parse_feed_pages(pages, feeds, photo_filters, per=["file_id"]),
                retired_ids,
            ),
            lambda: _update_latest_probes(
                warehouse,
                as_observations(parse_recheck_pages(pages, feeds, "file_id")),
                retired_ids,
            ),
            lambda: warehouse.replace(
                CRAWL_FILES,
                known_files.join(retired_ids, "file_id", "left_anti").unionByName(
                    new_files
                ),
            ),
        )
        warehouse.report("parse", run=run_number, **metrics, parsed_pages=page_count)
    return True


def _land_changed_links(
    warehouse: Warehouse, parsed_pages: DataFrame, retired_ids: DataFrame
) -> None:
    """Land records only for links with new or retired rows, since no other link's record can have changed."""
    table_existed = PARSED_PAGES in warehouse.tables
    changed_rows = _replace_retired_rows(
        warehouse, PARSED_PAGES, parsed_pages, retired_ids
    )
    affected_rows = (
        filter_by_batch_keys(warehouse.read(PARSED_PAGES), changed_rows, LINK_KEYS)
        if table_existed
        else changed_rows
    )
    ingest_read_feeds(warehouse, earliest_per_link(affected_rows.drop("file_id")))


def _update_latest_probes(
    warehouse: Warehouse, probes: DataFrame, retired_ids: DataFrame
) -> None:
    """Update the latest probe per URL. Older probes are considered only if the latest was in a retired file."""
    changed_rows = _replace_retired_rows(
        warehouse,
        PARSED_PROBES,
        last_per_key(probes, ["file_id", "url"], CHECK_ORDER),
        retired_ids,
    )
    candidates = [changed_rows]
    if CURRENT_PROBES in warehouse.tables:
        current_probes = warehouse.read(CURRENT_PROBES)
        stale_urls = warehouse.stage(
            current_probes.join(retired_ids, "file_id", "left_semi").select("url")
        )
        candidates += [
            current_probes,
            warehouse.read(PARSED_PROBES).join(
                broadcast_if_small(stale_urls), "url", "left_semi"
            ),
        ]
    valid_probes = reduce(DataFrame.unionByName, candidates).join(
        retired_ids, "file_id", "left_anti"
    )
    warehouse.replace(CURRENT_PROBES, last_per_key(valid_probes, ["url"], CHECK_ORDER))


def _replace_retired_rows(
    warehouse: Warehouse, table: str, new_rows: DataFrame, retired_ids: DataFrame
) -> DataFrame:
    """Append ``new_rows``, delete retired files' rows by rewriting the affected folders, and return both sets."""
    if table not in warehouse.tables or retired_ids.isEmpty():
        return warehouse.append(table, new_rows).rows
    existing_rows = warehouse.read(table)
    with_folder = existing_rows.withColumn(
        "folder", F.element_at(F.split("_metadata.file_path", "/"), -2)
    )
    retired_rows = with_folder.join(retired_ids, "file_id", "left_semi")
    suffixes = tuple(
        f"/{name}" for (name,) in retired_rows.select("folder").distinct().collect()
    )
    if folders := [
        folder for folder in warehouse.folders(table) if folder.endswith(suffixes)
    ]:
        folder_rows = warehouse.spark.read.schema(existing_rows.schema).parquet(
            *folders
        )
        warehouse.append(
            table,
            folder_rows.join(retired_ids, "file_id", "left_anti"),
            instead_of=folders,
        )
    return warehouse.append(table, new_rows).rows.unionByName(
        retired_rows.drop("folder")
    )


def listings_by_run(warehouse: Warehouse) -> DataFrame:
    """Return the ``full_run`` output plus ``added_in``: the incremental run that added each listing, or 0 if none."""
    listings = read_listing_summaries(warehouse).join(
        warehouse.read(ADDED_LISTINGS), "listing_id", "left"
    )
    stored_id = F.when(F.col("added_in").isNull(), F.col("listing_id"))
    return (
        listings.withColumn("stored_id", stored_id)
        .select(*RUN_COLUMNS, "added_in")
        .fillna(0, "added_in")
    )


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawl_dir: str | None = None,
    ignore_errors: bool = False,
    photo_filters: PhotoFilters = PHOTO_FILTERS,
) -> DataFrame:
    """Run the daily pipeline, parsing only crawl files that are new or changed since the last run.

    Reads all Parquet files under ``crawl_dir``, defaulting to fetched_pages in ``data_dir``. The resulting tables match
    those of ``full_run``. Runs are numbered from 1, and each reports how many files and pages it parsed.
    """
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    locations = (
        [crawl_dir] if crawl_dir else table_locations(spark, data_dir, "fetched_pages")
    )
    run_on_new_files(
        warehouse,
        locations,
        read_table(spark, data_dir, "feeds"),
        ignore_errors,
        photo_filters,
    )
    return listings_by_run(warehouse)

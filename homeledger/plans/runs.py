"""End-to-end jobs: warehouse bootstrap, initial load and the daily pipeline."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters
from homeledger.plans.landing import ingest, land
from homeledger.plans.normalizing import NAME_COLUMNS, normalize
from homeledger.plans.refreshing import read_refresh_candidates, refresh_from_pages
from homeledger.plans.scraping import read_crawl
from homeledger.plans.views import flag_new_rows, read_listing_summaries
from homeledger.session import run_concurrently
from homeledger.sources.schemas import ACTIVE, WAREHOUSE_SCHEMAS
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse

RUN_COLUMNS = [
    *[
        "stored_id",
        "fingerprint",
        "county",
        "city",
        "property_type",
        "deal_type",
        "price",
        "published_on",
    ],
    *["history_rows", "image_rows", "status", "valid_from"],
]


def run_pipeline(
    warehouse: Warehouse,
    pages: DataFrame,
    feeds: DataFrame,
    ignore_errors: bool = False,
    photo_tests: PhotoFilters = PHOTO_FILTERS,
) -> None:
    """Ingest, normalise and refresh, committing after each stage.

    Every stage is idempotent, so a restart reruns them all and also picks up any pages crawled since the
    failure.
    """
    ingest(warehouse, pages, feeds, photo_tests)
    normalize(warehouse)
    refresh_from_pages(warehouse, pages, feeds, ignore_errors)


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
    photo_tests: PhotoFilters = PHOTO_FILTERS,
) -> DataFrame:
    """Run the daily pipeline: scrape all feeds, land and normalise the new records, then refresh prices and status.

    The warehouse is in ``output_dir``. Missing tables are initialised from ``data_dir`` or created empty.
    Returns one row per listing with its dimension names, history and image row counts, and latest status.
    ``stored_id`` is null for listings inserted by this run.
    """
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    existing_listings = warehouse.read("listings")
    run_pipeline(warehouse, *read_crawl(spark, data_dir), ignore_errors, photo_tests)
    return flag_new_rows(
        read_listing_summaries(warehouse), existing_listings, "listing_id"
    ).select(RUN_COLUMNS)


def bucketed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket the warehouse by fingerprint, land and normalise the scraped records, and return the refresh candidates.

    All three steps join on the fingerprint. After bucketing, these joins shuffle only the batch, regardless of its
    size, and never the landing table or the listings. ``stored_id`` is null for listings inserted by this load.
    """
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    existing_listings = warehouse.read("listings")
    warehouse.bucket_by_fingerprint()
    land(warehouse, read_table(spark, data_dir, "scraped_listings"))
    normalize(warehouse)
    candidates = flag_new_rows(
        read_refresh_candidates(warehouse), existing_listings, "listing_id"
    )
    return candidates.select("stored_id", "fingerprint", "url", "platform", "price")


def initial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse from scraped records.

    The first valid record per fingerprint becomes one listing with one active history row. Returns the
    listings with their dimension names and image counts.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.create_missing_tables()
    land(warehouse, read_table(spark, data_dir, "scraped_listings"))
    normalize(warehouse)
    return read_listing_summaries(warehouse).select(
        "fingerprint",
        "listing_id",
        *NAME_COLUMNS,
        "area_m2",
        "floor",
        "price",
        "published_on",
        "status",
        "image_rows",
    )


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return each table's column names, row count, and number of pending or active rows."""
    open_row_filters = {
        "raw_listings": ~F.col("processed"),
        "listing_history": F.col("status") == ACTIVE,
    }

    def summarize_table(table: str) -> DataFrame:
        df = warehouse.read(table)
        return df.select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_if(open_row_filters.get(table, F.lit(False))).alias("open_rows"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, WAREHOUSE_SCHEMAS))


def bootstrap_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed_tables: tuple[str, ...] = ("raw_listings", "counties", "localities"),
) -> DataFrame:
    """Initialise a warehouse by copying ``seed_tables`` from ``data_dir`` and creating the other tables empty.

    The warehouse is then reopened from storage to verify that every table was persisted.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction():
        tables_to_copy = [
            table for table in seed_tables if table not in warehouse.tables
        ]
        run_concurrently(
            spark,
            *[
                partial(warehouse.replace, table, read_table(spark, data_dir, table))
                for table in tables_to_copy
            ],
        )
    created_tables = warehouse.create_missing_tables()
    reopened = Warehouse(spark, warehouse.root)
    if missing_tables := reopened.create_missing_tables():
        raise RuntimeError(f"{warehouse.root} did not keep the tables {missing_tables}")
    was_created = F.col("table_name").isin(created_tables).alias("created")
    return table_sizes(reopened).select(
        "table_name", was_created, "row_count", "column_names"
    )

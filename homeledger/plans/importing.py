"""Import crawls saved as HTML files into the input table of the scraping jobs."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.keys import last_per_key, filter_by_batch_keys
from homeledger.operators.pages import with_feed
from homeledger.plans.quarantine import BROKEN_LINES, QUARANTINED_FILES
from homeledger.session import run_concurrently
from homeledger.sources.saved_pages import SavedCrawl, decode_pages
from homeledger.sources.schemas import SCHEMAS, get_column_names
from homeledger.sources.store import TableStore
from homeledger.sources.tables import find_input_file

IMPORTED, MISSING, UNDECODABLE, UNREADABLE = OUTCOMES = (
    "imported",
    "missing",
    "undecodable",
    "unreadable",
)
UNLISTED = "unlisted"

_PAGES = "fetched_pages"
_FETCH_COLUMNS = [column for column in get_column_names(_PAGES) if column != "html"]


def import_saved_crawl(
    spark: SparkSession,
    crawl: SavedCrawl,
    feeds: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Atomically append a saved crawl to fetched_pages and return each fetch with its ``outcome``.

    The outcome is 'imported', 'missing' (no file), 'undecodable' (invalid bytes for the charset) or 'unreadable'
    (the file is too large or can't be read). Bad files never fail the job. They are recorded in quarantined_files,
    along with files not listed in the manifest. Malformed manifest lines are recorded in broken_lines.

    A fetch that failed or saved no page is inserted with null HTML. A fetch whose page was lost later is skipped so
    that it can't close a listing; re-importing the crawl after restoring the file adds it. Fetches already in the
    table are not duplicated, so crawls of any size can be imported one directory at a time.
    """
    store = TableStore(spark, output_dir)
    with store.transaction():
        if _PAGES not in store.tables and (
            input_path := find_input_file(spark, store.root, _PAGES)
        ):
            store.link(_PAGES, SCHEMAS[_PAGES], input_path)
        manifest, file_sizes = run_concurrently(
            spark,
            lambda: store.stage(crawl.manifest()),
            lambda: store.stage(crawl.sizes()),
        )
        fetches = store.stage(
            _deduplicate_fetches(store, manifest).join(file_sizes, "file_name", "left")
        )
        decoded = store.stage(
            decode_pages(crawl.with_contents(fetches)).withColumn(
                "html_sha256", F.sha2("html", 256)
            )
        )

        metrics = Observation()
        count_exprs = [
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ]
        outcomes = store.replace(
            "last_import",
            _compute_import_outcomes(fetches, decoded).observe(metrics, *count_exprs),
        ).rows
        malformed_lines = manifest.filter(F.col("reason").isNotNull()).select(
            "file", "line", "reason"
        )
        bad_files = _find_bad_files(outcomes, file_sizes).withColumn(
            "crawl", F.lit(crawl.folder)
        )
        page_count, bad_file_count, malformed_count = run_concurrently(
            spark,
            lambda: store.append(_PAGES, _select_new_pages(decoded, outcomes)).count,
            lambda: _append_new_rows(store, QUARANTINED_FILES, bad_files),
            lambda: _append_new_rows(store, BROKEN_LINES, malformed_lines),
        )
        store.report(
            "import",
            **metrics.get,
            pages=page_count,
            quarantined_files=bad_file_count,
            broken_lines=malformed_count,
        )
    imported_bytes = F.when(F.col("outcome") == IMPORTED, F.col("file_bytes")).alias(
        "file_bytes"
    )
    return with_feed(outcomes, feeds).select(
        *_FETCH_COLUMNS, "platform", "outcome", imported_bytes, "html_sha256"
    )


def _deduplicate_fetches(store: TableStore, manifest: DataFrame) -> DataFrame:
    """Return one valid manifest line per fetch, with ``is_stored`` flagging fetches already in the table."""
    valid_lines = manifest.filter(F.col("reason").isNull()).select(
        *_FETCH_COLUMNS, "file_name", "charset"
    )
    fetches = last_per_key(valid_lines, ["fetch_id"], ["file_name", "charset"])
    if _PAGES not in store.tables:
        return fetches.withColumn("is_stored", F.lit(False))
    existing_ids = filter_by_batch_keys(
        store.read(_PAGES).select("fetch_id"), valid_lines, ["fetch_id"]
    ).distinct()
    return fetches.join(
        existing_ids.withColumn("is_stored", F.lit(True)), "fetch_id", "left"
    ).fillna(False)


def _compute_import_outcomes(fetches: DataFrame, decoded: DataFrame) -> DataFrame:
    return fetches.join(
        decoded.select("fetch_id", "html_sha256", "decode_error"), "fetch_id", "left"
    ).withColumn(
        "outcome",
        F.when(F.col("file_bytes").isNull(), MISSING)
        .when(F.col("html_sha256").isNotNull(), IMPORTED)
        .when(F.col("decode_error").isNotNull(), UNDECODABLE)
        .otherwise(UNREADABLE),
    )


def _select_new_pages(decoded: DataFrame, outcomes: DataFrame) -> DataFrame:
    had_no_page = F.col("fetch_error").isNotNull() | F.col("file_name").isNull()
    fetches_without_html = outcomes.filter((F.col("outcome") != IMPORTED) & had_no_page)
    pages = decoded.dropna(subset="html").unionByName(
        fetches_without_html, allowMissingColumns=True
    )
    return (
        pages.filter(~F.col("is_stored"))
        .select(get_column_names(_PAGES))
        .sortWithinPartitions("kind")
    )


def _find_bad_files(outcomes: DataFrame, file_sizes: DataFrame) -> DataFrame:
    failed = outcomes.filter(F.col("outcome") != IMPORTED).withColumnRenamed(
        "outcome", "reason"
    )
    unlisted = file_sizes.join(outcomes, "file_name", "left_anti").withColumn(
        "reason", F.lit(UNLISTED)
    )
    columns = [
        "fetch_id",
        "url",
        "file_name",
        "file_bytes",
        "charset",
        "reason",
        "decode_error",
    ]
    return failed.select(columns).unionByName(unlisted, allowMissingColumns=True)


def _append_new_rows(store: TableStore, table: str, df: DataFrame) -> int:
    return store.append(
        table, df.subtract(store.read(table)) if table in store.tables else df
    ).count

"""Command-line interface. See ``homeledger --help``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from homeledger import models, plans, reports, streaming
from homeledger.plans.importing import import_saved_crawl
from homeledger.plans.refreshing import read_refresh_candidates
from homeledger.plans.scraping import import_page_dump
from homeledger.session import build_session
from homeledger.sources.catalog import publish_tables, register_tables
from homeledger.sources.saved_pages import open_saved_crawl
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming import crawl, loading, rechecks
from homeledger.streaming.source import read_arrivals

# Stream name -> (source table, job function, static tables the job requires).
STREAMS = {
    "extract-pages": ("fetched_pages", crawl.extract_pages, ["feeds"]),
    "announce-links": (
        "fetched_pages",
        crawl.announce_links,
        ["feeds", "raw_listings"],
    ),
    "count-fetches": ("fetched_pages", crawl.count_fetches, ["feeds"]),
    "land": ("scraped_listings", loading.land_continuously, []),
    "normalize": ("raw_listings", loading.normalize_continuously, []),
    "track-history": ("observations", rechecks.track_history, []),
    "track-url-status": ("observations", rechecks.track_url_status, []),
    "alert-on-drops": (
        "observations",
        lambda df, warehouse: rechecks.alert_on_drops(
            df, warehouse, read_refresh_candidates(warehouse)
        ),
        [],
    ),
}


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's batch jobs by name: public ``(spark, data_dir) -> DataFrame`` functions except ``read_*``."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required_params = [
            name
            for name, param in signature.parameters.items()
            if param.default is param.empty
        ]
        if (
            required_params == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        ):
            jobs[name] = function
    return {
        name: job for name, job in jobs.items() if not name.startswith(("_", "read_"))
    }


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch jobs that process listings."""
    jobs = {}
    for package in (plans, reports, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def _run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    result_dir: str | None,
    **arguments,
) -> None:
    result_df = job(spark, **arguments)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _stream(
    spark: SparkSession,
    name: str,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    every: str,
    max_bytes: int,
    **options,
) -> None:
    source_table, job, static_tables = STREAMS[name]
    if unknown_options := set(options) - set(inspect.signature(job).parameters):
        raise SystemExit(f"the stream {name} has no option {unknown_options.pop()}")
    writer = job(
        read_arrivals(spark, arrivals_dir, source_table, max_bytes),
        Warehouse(spark, output_dir).complete_from(data_dir),
        *[read_table(spark, data_dir, static_table) for static_table in static_tables],
        **options,
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def _import_pages(spark: SparkSession, dump_dir: str, data_dir: str) -> None:
    import_page_dump(spark, dump_dir, read_table(spark, data_dir, "feeds"), data_dir)


def _import_html(spark: SparkSession, saved_dir: str, data_dir: str) -> None:
    import_saved_crawl(
        spark,
        open_saved_crawl(spark, saved_dir),
        read_table(spark, data_dir, "feeds"),
        data_dir,
    )


def _query(spark: SparkSession, output_dir: str, query: str) -> DataFrame:
    register_tables(spark, output_dir)
    return spark.sql(query)


def _bucket(spark: SparkSession, output_dir: str) -> None:
    Warehouse(spark, output_dir).bucket_by_fingerprint()


def _compact(spark: SparkSession, output_dir: str) -> None:
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction():
        for table in warehouse.tables:
            warehouse.compact(table)


def _status(spark: SparkSession, output_dir: str) -> None:
    warehouse = Warehouse(spark, output_dir)
    table_dirs = {table: warehouse.folders(table) for table in warehouse.tables}
    status = {
        "commit": warehouse.version,
        "tables": table_dirs,
        "marks": warehouse.marks,
        "counts": warehouse.counts,
    }
    print(json.dumps(status | {"unused_folders": warehouse.unused_folders()}, indent=2))


def add_job_subcommand(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    """Add a subcommand for the job, with options for its directory, boolean, date and mapping parameters."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(action=_run, job=job)
    parser.add_argument(
        "data_dir",
        help="a folder of <table>.parquet, or the output folder of an earlier job",
    )
    parser.add_argument(
        "--result-dir",
        help="write the result here as Parquet instead of showing its first rows",
    )
    for param in inspect.signature(job).parameters.values():
        flag = "--" + param.name.replace("_", "-")
        if param.name == "output_dir":
            parser.add_argument(
                flag,
                help="where the job keeps its tables; by default under spark.checkpoint.dir",
            )
        elif param.name == "crawl_dir":
            parser.add_argument(
                flag,
                help="where the crawler leaves its files; by default data_dir's fetched_pages",
            )
        elif param.default is False:
            parser.add_argument(flag, action="store_true")
        elif isinstance(param.default, date):
            parser.add_argument(
                flag,
                type=date.fromisoformat,
                default=param.default,
                metavar="YYYY-MM-DD",
            )
        elif isinstance(param.default, Mapping):
            parser.add_argument(
                flag, type=json.loads, default=param.default, metavar="JSON"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homeledger", description="Property ads from crawled pages to a warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    job_subparsers = subparsers.add_parser(
        "run", help="run a batch job"
    ).add_subparsers(required=True, metavar="job")
    for name, job in sorted(find_jobs().items()):
        add_job_subcommand(job_subparsers, name, job)

    stream = subparsers.add_parser(
        "stream", help="process the Parquet files that arrive in a folder"
    )
    stream.set_defaults(action=_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("arrivals_dir")
    stream.add_argument(
        "data_dir", help="the feeds, and any stored tables to start from"
    )
    stream.add_argument("output_dir")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when done",
    )
    stream.add_argument("--max-bytes", type=int, help="the most input per micro-batch")
    stream.add_argument(
        "--ignore-errors",
        action="store_true",
        default=argparse.SUPPRESS,
        help="for track-history",
    )
    stream.add_argument(
        "--photo-tests",
        type=json.loads,
        default=argparse.SUPPRESS,
        help="JSON, for extract-pages",
    )

    sql = subparsers.add_parser(
        "sql", help="query a warehouse's seven tables by their names"
    )
    sql.set_defaults(action=_run, job=_query)
    sql.add_argument("output_dir")
    sql.add_argument("query")
    sql.add_argument(
        "--result-dir",
        help="write the result here as Parquet instead of showing its first rows",
    )

    for name, action, help_text, arg_names in (
        (
            "import-pages",
            _import_pages,
            "make JSON lines the fetched_pages of a folder",
            ["dump_dir", "data_dir"],
        ),
        (
            "import-html",
            _import_html,
            "add saved HTML files to a folder's fetched_pages",
            ["saved_dir", "data_dir"],
        ),
        (
            "publish",
            publish_tables,
            "enter the seven tables in a database of the catalog",
            ["location", "database"],
        ),
        (
            "bucket",
            _bucket,
            "bucket landing rows and listings by fingerprint, as their size calls for",
            ["output_dir"],
        ),
        (
            "compact",
            _compact,
            "rewrite each written table as one folder of even files",
            ["output_dir"],
        ),
        (
            "status",
            _status,
            "show the last commit and the folders it no longer uses",
            ["output_dir"],
        ),
    ):
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(action=action)
        for arg_name in arg_names:
            command.add_argument(arg_name)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    arguments = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("homeledger").setLevel(logging.INFO)
    arguments.pop("action")(build_session(), **arguments)

"""Join fetched pages to their feeds and extract text fields from the HTML.

HTML is by far the largest column. It is parsed in the scan stage, passed to Python once, and dropped
there, so duplicate fetches are removed afterwards, when only the much smaller extracted fields remain.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from homeledger.functions import markup, selectors
from homeledger.functions.markup import Page
from homeledger.functions.numbers import parse_price
from homeledger.operators.portals import DETAIL_PAGE, LAYOUTS_BY_KIND, PORTAL_B, PORTALS
from homeledger.operators.skew import broadcast_if_small, repartition_if_small

# Pickle these two modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(selectors)

ARRAY_TEXT_COLUMNS = ("crumbs", "lines", "area_texts", "image_srcs")
UNKNOWN_PAGE_ERROR = "no page of a known portal"

# Emit a batch after this much HTML. As Python objects, parsed results can be many times larger than their pages.
CHUNK_CHARS = 2**19


def with_feed(df: DataFrame, feeds: DataFrame, *columns: str) -> DataFrame:
    """Left join each row to its feed, adding ``platform`` and ``columns`` (null if no feed matches)."""
    return df.join(
        broadcast_if_small(feeds.select("feed_id", "platform", *columns)),
        "feed_id",
        "left",
    )


def filter_by_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    return pages.where(F.col("kind").isin(*kinds))


def prepare_for_parsing(
    pages: DataFrame, feeds: DataFrame, *feed_columns: str
) -> DataFrame:
    """Add each page's platform and ``feed_columns``, repartitioning small inputs so parsing uses all cores."""
    return with_feed(repartition_if_small(pages), feeds, *feed_columns)


def fetch_succeeded() -> Column:
    """Return a predicate for fetches that returned HTML, even if empty, without an error."""
    return F.col("html").isNotNull() & F.col("fetch_error").isNull()


def parse_pages(
    pages: DataFrame, parser: Callable[[str, str, Page], dict], schema: str
) -> DataFrame:
    """Replace ``html`` with the columns in ``schema``, extracted by ``parser(kind, platform, page)``.

    The new columns are null when ``html`` is null. A bad page never fails the job: if parsing raises an
    exception, the columns are also null and ``read_error`` records the exception.
    """
    parsed_schema = StructType.fromDDL(f"{schema}, read_error string")
    arrow_type = to_arrow_type(parsed_schema)
    passthrough_schema = pages.drop("html").schema

    def parse_page(kind: str, platform: str | None, html: str | None) -> dict | None:
        try:
            return None if html is None else parser(kind, platform, Page(html))
        except Exception as error:
            return {"read_error": f"{type(error).__name__}: {error}"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_batch = batch.drop_columns("html")
            results = []
            char_count = 0
            html_strings = (html.as_py() for html in batch["html"])
            rows = zip(
                batch["kind"].to_pylist(), batch["platform"].to_pylist(), html_strings
            )
            for end, (kind, platform, html) in enumerate(rows, 1):
                results.append(parse_page(kind, platform, html))
                char_count += len(html or "")
                if char_count >= CHUNK_CHARS or end == batch.num_rows:
                    chunk = passthrough_batch.slice(end - len(results), len(results))
                    yield chunk.append_column("_found", pa.array(results, arrow_type))
                    results, char_count = [], 0

    output_schema = StructType(
        [*passthrough_schema, StructField("_found", parsed_schema)]
    )
    return pages.mapInArrow(parse_batches, output_schema).select(
        *passthrough_schema.names, "_found.*"
    )


def read_fields(pages: DataFrame, *kinds: str) -> DataFrame:
    """Replace ``html`` with an array column per field of the given page kinds; null if not in the page's layout."""
    layouts = {
        (kind, platform): fields
        for kind in kinds
        for platform, fields in LAYOUTS_BY_KIND[kind].items()
    }

    def extract_fields(kind: str, platform: str, page: Page) -> dict:
        return {
            name: field.values(page)
            for name, field in layouts.get((kind, platform), {}).items()
        }

    return parse_pages(
        pages,
        extract_fields,
        ", ".join(f"{name} array<string>" for name in _field_names(*kinds)),
    )


def _field_names(*kinds: str) -> list[str]:
    return list(
        dict.fromkeys(
            name
            for kind in kinds
            for fields in LAYOUTS_BY_KIND[kind].values()
            for name in fields
        )
    )


def read_ad_texts(pages: DataFrame, *other_kinds: str) -> DataFrame:
    """Replace the ``html`` of detail pages with their raw text fields, in the format of the ad_texts table.

    Pages of ``other_kinds`` are parsed in the same pass.
    """
    scalar_columns = {
        name: F.get(name, 0)
        for name in _field_names("detail")
        if name not in ARRAY_TEXT_COLUMNS
    }
    # Portal B's breadcrumbs start with an icon-only link.
    breadcrumbs = F.filter(
        "crumbs", lambda crumb: (crumb != "") | (F.col("platform") != PORTAL_B)
    )
    return read_fields(pages, "detail", *other_kinds).withColumns(
        {**scalar_columns, "crumbs": breadcrumbs}
    )


def extract_detail_texts(
    pages: DataFrame, feeds: DataFrame, *portals: str
) -> DataFrame:
    """Extract the text fields of each successful detail fetch from ``portals``, without deduplicating."""
    details = prepare_for_parsing(filter_by_kind(pages, "detail"), feeds).where(
        fetch_succeeded() & F.col("platform").isin(*portals)
    )
    return read_ad_texts(details.select("fetch_id", "url", "kind", "platform", "html"))


def extract_portal_texts(pages: DataFrame, feeds: DataFrame, portal: str) -> DataFrame:
    """Return one row per successful detail fetch from ``portal``, with that portal's text fields."""
    return (
        extract_detail_texts(pages, feeds, portal)
        .select("fetch_id", *DETAIL_PAGE[portal])
        .distinct()
    )


def parse_recheck_pages(
    pages: DataFrame, feeds: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Parse each recheck row into an ad observation, keeping ``passthrough_columns``. Does not deduplicate.

    ``state`` is 'error' if there is no parseable page from a known portal, 'gone' if the portal marks the ad as
    withdrawn (with a notice, or any redirect on portal B), and otherwise 'priced' or 'unpriced'.
    ``observed_price`` is null for 'error' and 'gone', and 0 for 'unpriced'. ``error`` holds the failure reason.
    """
    is_readable = fetch_succeeded() & F.coalesce(
        F.col("platform").isin(*PORTALS), F.lit(False)
    )
    is_redirected = (F.col("platform") == PORTAL_B) & ~F.col("final_url").eqNullSafe(
        F.col("url")
    )
    rechecks = prepare_for_parsing(filter_by_kind(pages, "recheck"), feeds).select(
        *[
            "fetch_id",
            "url",
            "fetched_at",
            "fetch_error",
            "kind",
            "platform",
            *passthrough_columns,
        ],
        is_readable.alias("readable"),
        is_redirected.alias("redirected"),
        F.when(is_readable & ~is_redirected, F.col("html")).alias("html"),
    )
    price, state = F.col("price"), F.col("state")
    return (
        read_fields(rechecks, "recheck")
        .withColumn("price", parse_price(F.get("price_text", 0)))
        .withColumn(
            "state",
            F.when(~F.col("readable") | F.col("read_error").isNotNull(), "error")
            .when(F.col("redirected") | (F.size("gone_notice") > 0), "gone")
            .when(price > 0, "priced")
            .otherwise("unpriced"),
        )
        .withColumn(
            "observed_price",
            F.when(state == "priced", price).when(state == "unpriced", 0),
        )
        .withColumn(
            "error",
            F.when(
                state == "error",
                F.coalesce("fetch_error", "read_error", F.lit(UNKNOWN_PAGE_ERROR)),
            ),
        )
        .select(
            "fetch_id",
            "url",
            "state",
            "observed_price",
            "fetched_at",
            "error",
            *passthrough_columns,
        )
    )

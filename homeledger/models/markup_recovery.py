"""Recover fields after a portal has renamed its CSS classes.

Generated class names change between a portal's releases, but the DOM structure is mostly stable. Pages where a
field was extracted are therefore used to learn class-independent *locators*: a tag *path* plus a rule that selects
the n-th element on it, the element after a given label, or all elements. On a page where the field is missing, an
element that matches a locator is accepted if its classes were never seen on that path. An element with known
classes is some other content: the listing doesn't have the field, which lowers the locator's confidence.
"""

import sys
from collections import defaultdict
from zlib import crc32

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.markup import Element, Page
from homeledger.operators.pages import (
    fetch_succeeded,
    filter_by_kind,
    parse_pages,
    prepare_for_parsing,
)
from homeledger.operators.portals import LAYOUTS_BY_KIND, PORTALS
from homeledger.operators.skew import broadcast_if_small
from homeledger.plans.scraping import read_crawl
from homeledger.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A locator is trusted if the Laplace-smoothed probability that it selects the field is at least this high.
MIN_CONFIDENCE = 0.9

# Candidate paths are sent to tasks as a set of hash buckets, so its size is bounded regardless of crawl size.
# Paths that only collide with a candidate are emitted too, then dropped by the join with the trusted locators.
_NUM_PATH_BUCKETS = 2**20

# Semantic attributes that tend to stay the same across releases.
_STABLE_ATTRIBUTES = (
    "data-cy",
    "data-testid",
    "data-sentry-element",
    "data-sentry-source-file",
    "aria-label",
)

# Longer paths are replaced by their checksum to bound the memory per element on deeply nested pages.
_MAX_PATH_LENGTH = 400

_FIELD_KEYS = ["platform", "field"]
_CANDIDATE_SCHEMA = "field string, path string, position int, label string, classes string, is_field boolean, value string"


def _build_element_paths(page: Page) -> dict[Element, str]:
    paths = {page.root: ""}
    for element in page.inside(page.root):
        source = element.source.lower()
        attribute_values = [
            element.attribute(name) or ""
            for name in _STABLE_ATTRIBUTES
            if name in source
        ]
        path = f"{paths[element.parent]}/{':'.join([element.tag, *attribute_values])}"
        paths[element] = (
            path if len(path) <= _MAX_PATH_LENGTH else f"#{crc32(path.encode()):x}"
        )
    return paths


def _hash_path_to_bucket(platform: str, field_name: str, path: str) -> int:
    return crc32(f"{platform} {field_name} {path}".encode()) % _NUM_PATH_BUCKETS


def _extract_field_buckets(kind: str, platform: str, page: Page) -> dict:
    paths = _build_element_paths(page)
    fields = LAYOUTS_BY_KIND[kind][platform].items()
    return {
        "slots": [
            _hash_path_to_bucket(platform, name, paths[element])
            for name, field in fields
            for element in field.elements(page)
        ]
    }


def _collect_css_classes(element: Element) -> str:
    """Return the CSS classes of the element and its ancestors, since a selector may depend on any of them."""
    class_names = []
    while element:
        class_names.append(element.attribute("class"))
        element = element.parent
    return " > ".join(filter(None, reversed(class_names)))


def find_candidate_buckets(pages: DataFrame) -> set[int]:
    """Return the hash buckets of paths where a field occurs often enough for a locator to reach ``MIN_CONFIDENCE``."""
    occurrences = parse_pages(pages, _extract_field_buckets, "slots array<int>").select(
        F.explode("slots").alias("slot")
    )
    max_confidence = (F.col("count") + 1) / (F.col("count") + 2)
    return {
        row.slot
        for row in occurrences.groupBy("slot")
        .count()
        .filter(max_confidence >= MIN_CONFIDENCE)
        .collect()
    }


def extract_candidate_elements(pages: DataFrame, buckets: set[int]) -> DataFrame:
    """Return all elements on candidate paths. If a page lacks the field, ``is_field`` is null and ``value`` is set."""

    def extract_from_page(kind: str, platform: str, page: Page) -> dict:
        elements_by_path = defaultdict(list)
        candidates = []
        for element, path in _build_element_paths(page).items():
            elements_by_path[path].append(element)
        for name, field in LAYOUTS_BY_KIND[kind][platform].items():
            matched = set(field.elements(page))
            for path in [
                path
                for path in elements_by_path
                if _hash_path_to_bucket(platform, name, path) in buckets
            ]:
                for position, element in enumerate(elements_by_path[path], 1):
                    flag_and_value = (
                        (element in matched, None)
                        if matched
                        else (None, field.read(page, element))
                    )
                    candidates.append(
                        (
                            name,
                            path,
                            position,
                            page.text_before(element),
                            _collect_css_classes(element),
                            *flag_and_value,
                        )
                    )
        return {"occupants": candidates}

    parsed_pages = parse_pages(
        pages, extract_from_page, f"occupants array<struct<{_CANDIDATE_SCHEMA}>>"
    )
    return parsed_pages.select("fetch_id", "platform", F.inline("occupants"))


def recover_fields(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per recovered value, with the new CSS classes needed to update the portal's layout."""
    valid_pages = prepare_for_parsing(
        filter_by_kind(pages, "search", "detail"), feeds
    ).filter(fetch_succeeded())
    valid_pages = valid_pages.filter(F.col("platform").isin(*PORTALS)).select(
        "fetch_id", "kind", "platform", "html"
    )
    candidates = materialize(
        extract_candidate_elements(valid_pages, find_candidate_buckets(valid_pages))
    )

    path_keys = [*_FIELD_KEYS, "path"]
    locator_rules = F.array(
        F.lit("all"),
        F.concat(F.lit("number "), "position"),
        F.concat(F.lit("after "), "label"),
    )
    labelled_df = candidates.filter(F.col("is_field").isNotNull())
    known_classes = broadcast_if_small(
        materialize(labelled_df.select(*path_keys, "classes").distinct())
    )
    element_locators = candidates.withColumn("place", F.explode(locator_rules))
    trusted_locators = materialize(
        element_locators.join(known_classes, [*path_keys, "classes"], "left_semi")
        .groupBy(*path_keys, "place")
        .agg(((F.count_if("is_field") + 1) / (F.count("*") + 2)).alias("confidence"))
        .filter(F.col("confidence") >= MIN_CONFIDENCE)
    )
    unseen_df = element_locators.filter(F.col("value") != "").join(
        known_classes, [*path_keys, "classes"], "left_anti"
    )
    recovered_df = unseen_df.join(
        broadcast_if_small(trusted_locators), [*path_keys, "place"]
    )
    return recovered_df.groupBy(
        "fetch_id",
        *path_keys,
        "position",
        "value",
        F.col("classes").alias("new_classes"),
    ).agg(F.max("confidence").alias("confidence"))


def recover_changed_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the texts and links that the portals' layouts miss on pages whose CSS classes were renamed.

    Return one row per page, field and value, with the element's ``path``, its ``new_classes`` and the
    locator's ``confidence``.
    """
    return recover_fields(*read_crawl(spark, data_dir))

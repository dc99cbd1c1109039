"""Probabilistic record linkage of homes across portals when they share no fingerprint, URL or photo.

A repost usually follows its original within days, in the same location, with nearly the same price and area. Each
listing is assigned to several *blocks* (the ``cell`` column) by blocking rules that range from strict to loose.
Listings on different portals that share a block are candidate pairs, however far apart in time. Every pair is scored
on its strictest shared block, because in a dense market the true original may not be the nearest candidate.

Pairs are never materialised, as their number is quadratic in the block size. Instead, listings with the same block,
day and portal form a *match group* (``class_id``), and links connect groups. The cost of a block is therefore linear
in its listings plus at most quadratic in the number of days.

There are no labels, so probabilities are calibrated against a control: the same search with the listing shifted a
month earlier, where candidates are chance matches. If a type of match occurs 100 times in the actual search and 10
times in the control, about 90 of the 100 are true matches.

Spark estimates the size of exploded rows from their source files, and would broadcast millions of them.
The joins here use sort-merge hints to prevent that.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions.homes import parse_floor, normalize_floor
from homeledger.operators.skew import broadcast_if_small, join_summary
from homeledger.reports.photos import find_shared_photo_pairs
from homeledger.session import run_concurrently
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_tables

# Values within the tolerance always share a block, and values twice as far apart never do.
PRICE_TOLERANCE = 0.05
AREA_TOLERANCE_M2 = 2.5

CONTROL_DAYS = 30
# A repost after this many days is half as common as one on the same day. Longer gaps are rarer, but never ruled out.
RECENCY_HALF_WEIGHT_DAYS = 7

# Attributes that must match besides location, deal type and property type, from strongest to weakest evidence.
MATCH_LEVELS = {
    "same price, area and details": ("price", "near_area", "details"),
    "price, area and details": ("near_price", "near_area", "details"),
    "price and area": ("near_price", "near_area"),
    "same price and details": ("price", "details"),
    "price and details": ("near_price", "details"),
}

# Alternative blocking keys per attribute, as sets of columns that must be equal. Two offset grids cover a tolerance.
_BLOCKING_KEY_OPTIONS = {
    "price": [{"price", "price_grid_0", "price_grid_1"}],
    "near_price": [{"price_grid_0"}, {"price_grid_1"}],
    "near_area": [{"area_grid_0"}, {"area_grid_1"}],
    "details": [{"details"}],
}
# Maps each blocking rule to its match level.
_BLOCKING_RULE_LEVELS = {
    frozenset().union(*key_sets): level
    for level, attributes in enumerate(MATCH_LEVELS.values())
    for key_sets in product(*map(_BLOCKING_KEY_OPTIONS.get, attributes))
}


def _compute_block_coefficients() -> dict[frozenset[str], list[int]]:
    """Return per-level inclusion-exclusion coefficients for the blocking rules and their intersections.

    With these weights, each pair is counted exactly once, at the level of its strictest shared block.
    """
    unmatched_terms = Counter({frozenset(): 1})
    coefficients = defaultdict(lambda: [0] * len(MATCH_LEVELS))
    for rule, level in _BLOCKING_RULE_LEVELS.items():
        for term, coefficient in list(unmatched_terms.items()):
            coefficients[term | rule][level] += coefficient
            unmatched_terms[term | rule] -= coefficient
    return {
        rule: per_level for rule, per_level in coefficients.items() if any(per_level)
    }


def _assign_blocks(homes: DataFrame, rules: Iterable[frozenset[str]]) -> DataFrame:
    """Return one row per listing and applicable blocking rule (``kind``), with its block key (``cell``)."""
    area = F.col("area_m2")
    scaled = {
        "price": F.ln("price") / (2 * log(1 + PRICE_TOLERANCE)),
        "area": area / (2 * AREA_TOLERANCE_M2),
    }
    grids = {
        f"{name}_grid_{shift}": F.floor(value + shift / 2)
        for name, value in scaled.items()
        for shift in (0, 1)
    }
    block_keys = [
        F.when(
            area.isNotNull()
            | F.lit(
                all(
                    columns.isdisjoint(key_set)
                    for key_set in _BLOCKING_KEY_OPTIONS["near_area"]
                )
            ),
            F.xxhash64(F.lit(rule_idx), "market", *sorted(columns)),
        )
        for rule_idx, columns in enumerate(rules)
    ]
    blocked_df = homes.withColumns(grids).select(
        *homes.columns, F.posexplode(F.array(*block_keys)).alias("kind", "cell")
    )
    return blocked_df.dropna(subset="cell")


def build_match_features(
    listings: DataFrame, landed: DataFrame, localities: DataFrame
) -> DataFrame:
    """Build the features used to compare listings. Localities are matched by name, since one may have two ids.

    Use the initial price from the raw listing where available, because each ad is later repriced independently.
    """
    first_seen = landed.select(
        "fingerprint", "url", "platform", F.col("price").alias("first_price")
    )
    price = F.when(F.col("first_price") > 0, F.col("first_price")).otherwise(
        F.col("price")
    )
    locality = F.coalesce("city", F.col("locality_id").cast("string"))
    market = F.struct("county_id", locality, "property_type_id", "deal_type_id")
    details = F.struct(normalize_floor(parse_floor(F.col("floor"))), F.lower("layout"))
    return (
        listings.join(first_seen.dropna(subset="platform").hint("merge"), "fingerprint")
        .withColumn("price", price)
        .filter((F.col("price") > 0) & F.col("published_on").isNotNull())
        .join(broadcast_if_small(localities), "locality_id", "left")
        .select(
            *["listing_id", "platform", "url", "price", "area_m2"],
            F.unix_date("published_on").alias("day"),
            F.xxhash64(market.cast("string")).alias("market"),
            details.cast("string").alias("details"),
        )
    )


def _build_comparison_scopes(homes: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Put all listings in the global scope (``circle`` 0), and add copies with a negative ``sign`` for known matches.

    Each shared URL and each known pair gets its own scope, so summing signed counts per scope cancels those pairs out.
    """
    shared_urls = (
        homes.groupBy("url")
        .agg((F.min("platform") != F.max("platform")).alias("is_shared"))
        .filter("is_shared")
    )
    url_scopes = join_summary(
        homes, shared_urls.hint("merge"), ["url"], "left_semi"
    ).withColumn("circle", F.xxhash64("url"))
    urls = homes.select("listing_id", "url").hint("merge")
    pair_keys = ["listing_1", "listing_2"]
    pairs = known_pairs.join(urls.toDF(pair_keys[0], "url_1"), pair_keys[0]).join(
        urls.toDF(pair_keys[1], "url_2"), pair_keys[1]
    )
    pairs = pairs.filter(F.coalesce(F.col("url_1") != F.col("url_2"), F.lit(True)))
    pair_scopes = pairs.select(
        F.explode(F.array(*pair_keys)).alias("listing_id"),
        F.xxhash64(*pair_keys).alias("circle"),
    )
    known_scopes = url_scopes.unionByName(
        pair_scopes.hint("merge").join(homes, "listing_id")
    ).withColumn("sign", F.lit(-1))
    return homes.withColumns({"circle": F.lit(0), "sign": F.lit(1)}).unionByName(
        known_scopes
    )


def _find_linked_members(scoped_df: DataFrame) -> DataFrame:
    """Return one row per listing and block in which it has candidate matches, with their count as ``links``."""
    blocked_df = _assign_blocks(scoped_df, _BLOCKING_RULE_LEVELS)
    group_keys = ["circle", "cell", "platform"]
    num_candidates = F.sum("count").over(Window.partitionBy("circle", "cell")) - F.col(
        "count"
    )
    counts_df = (
        blocked_df.groupBy(*group_keys)
        .count()
        .withColumn("partners", num_candidates)
        .filter(F.col("partners") > 0)
    )
    candidates = join_summary(blocked_df, counts_df.hint("merge"), group_keys)
    members = candidates.groupBy(
        "listing_id", "cell", "day", "platform", "kind", "crowding"
    )
    linked_df = members.agg(
        F.sum(F.col("sign") * F.col("partners")).alias("links")
    ).filter(F.col("links") > 0)
    level = F.lit(list(_BLOCKING_RULE_LEVELS.values()))[F.col("kind")]
    return linked_df.withColumns(
        {"level": level, "class_id": F.xxhash64("cell", "day", "platform")}
    )


def _with_block_peers(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add to each match group an array of all groups with the same ``keys``, at most one per day and portal."""
    blocks = groups.groupBy(*keys).agg(
        F.collect_list(F.struct(*groups.drop(*keys).columns)).alias("cellmates")
    )
    return blocks.select("*", F.inline("cellmates"))


def _is_earlier_cross_portal_match(match: Column) -> Column:
    """Check whether ``match`` is an earlier group on another portal. Same-day ties are broken by portal name."""
    days = F.col("day") - match["day"]
    platform = F.col("platform")
    match_platform = match["platform"]
    return ((days > 0) & (platform != match_platform)) | (
        (days == 0) & (platform > match_platform)
    )


def _recency_weight(days: Column) -> Column:
    return 1 / (1 + (days / RECENCY_HALF_WEIGHT_DAYS) ** 2)


def _estimate_match_odds(scoped_df: DataFrame) -> DataFrame:
    """Estimate the odds that a same-day candidate pair is a true match, per ``level`` and ``crowding``."""
    coefficients = _compute_block_coefficients()
    keys = ["circle", "cell", "kind", "sign", "crowding"]
    groups = _with_block_peers(
        _assign_blocks(scoped_df, coefficients)
        .groupBy(*keys, "day", "platform")
        .count(),
        keys,
    )
    links = groups.withColumn("match", F.explode("cellmates")).filter(
        _is_earlier_cross_portal_match(F.col("match"))
    )
    links = links.withColumn("days_apart", F.col("day") - F.col("match.day"))
    # Either listing may be the later one, so any non-zero gap occurs by chance twice as often as a same-day match.
    days = F.col("days_apart")
    control_days = F.col("days_apart") - CONTROL_DAYS
    control_weight = (
        F.when(control_days > 0, _recency_weight(control_days))
        .when(control_days == 0, 0.5)
        .otherwise(0)
    )
    pair_counts = links.groupBy("kind", "crowding", days).agg(
        F.expr("sum(sign * count * match.count) AS pairs")
    )
    level_coeffs = F.posexplode(
        F.lit(list(coefficients.values()))[F.col("kind")]
    ).alias("level", "times")
    level_counts = (
        pair_counts.select("*", level_coeffs)
        .groupBy("level", "crowding", days)
        .agg(F.expr("sum(times * pairs) AS pairs"))
    )
    matches, chance_matches = (
        F.sum(F.col("pairs") * weight)
        for weight in (_recency_weight(days), control_weight)
    )
    odds = (F.greatest(matches - chance_matches, F.lit(0)) + 0.5) / (
        chance_matches + 0.5
    )
    return level_counts.groupBy("level", "crowding").agg(odds.alias("odds"))


def _link_match_groups(members: DataFrame, odds: DataFrame) -> DataFrame:
    """Return each match group's first member with the group's ``originals``. These arrays are never shuffled."""
    keys = ["cell", "level", "crowding"]
    day = F.col("day")
    groups = members.groupBy(*keys, "class_id", "day", "platform").agg(
        F.count("*").alias("class_size"),
        F.min(F.struct("listing_id", "links")).alias("first"),
    )
    groups = _with_block_peers(groups.select("*", "first.*").drop("first"), keys)

    def compute_probability(days: Column) -> Column:
        return (1 - 1 / (1 + F.col("odds") * _recency_weight(days))).alias(
            "probability"
        )

    def build_link(match: Column) -> Column:
        days = day - match["day"]
        group_cols = [match[name].alias(name) for name in ("class_id", "class_size")]
        return F.struct(
            days.alias("days_apart"), *group_cols, compute_probability(days)
        )

    return (
        groups.join(broadcast_if_small(odds), ["level", "crowding"], "left")
        .withColumn("earlier", F.filter("cellmates", _is_earlier_cross_portal_match))
        .withColumn(
            "probability", compute_probability(day - F.array_max("earlier.day"))
        )
        .withColumn(
            "originals",
            F.when(
                F.size("earlier") > 0, F.sort_array(F.transform("earlier", build_link))
            ),
        )
        .drop("cellmates", "earlier")
    )


def score_matches(homes: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Return one row per member of each match group that has candidates, with ``originals`` on the first member.

    ``originals`` lists the earlier groups on other portals, each with its size and the probability that a pair of
    listings from the two groups is the same home. Pairs that share a URL or appear in ``known_pairs`` (with
    ``listing_1`` < ``listing_2``) are already matched and are excluded. Chance matches are more common in dense
    markets, so odds are calibrated against the control per match level and order of magnitude of market size.
    The odds then decay with the number of days between the listings.
    """
    homes = materialize(homes)
    markets = homes.groupBy("market").agg(
        F.floor(F.log(4.0, F.count("*"))).alias("crowding")
    )
    scoped_df = materialize(
        join_summary(
            _build_comparison_scopes(homes, known_pairs),
            markets.hint("merge"),
            ["market"],
        )
    )
    members, odds = run_concurrently(
        homes.sparkSession,
        lambda: materialize(_find_linked_members(scoped_df)),
        lambda: materialize(_estimate_match_odds(scoped_df)),
    )

    first_members = _link_match_groups(members, odds)
    group_stats = first_members.select(
        "class_id",
        "class_size",
        "probability",
        F.col("listing_id").alias("first_member"),
    )
    enriched_df = join_summary(
        members, group_stats.filter(F.col("class_size") > 1).hint("merge"), ["class_id"]
    )
    other_members = enriched_df.filter(
        ~F.col("listing_id").eqNullSafe(F.col("first_member"))
    )
    return first_members.unionByName(other_members, allowMissingColumns=True).select(
        *[
            "listing_id",
            "platform",
            F.date_from_unix_date("day").alias("published_on"),
            "class_id",
            "class_size",
        ],
        F.lit(list(MATCH_LEVELS))[F.col("level")].alias("evidence"),
        *["links", "probability", "originals"],
    )


def expand_matches(
    members: DataFrame,
    homes: DataFrame,
    known_pairs: DataFrame,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Expand ``score_matches`` output to one row per listing and candidate original, limited to ``listings`` if given.

    ``days_apart``, ``area_gap`` and ``price_ratio`` (of the initial prices) compare the listing with its match.
    """
    pair_keys = ["listing_id", "match_id"]
    selected_members = (
        members
        if listings is None
        else members.join(listings, "listing_id", "left_semi")
    )
    links = members.select("class_id", F.explode("originals").alias("link"))
    candidates = members.select("listing_id", "class_id").toDF(
        "match_id", "match_class"
    )
    level = F.array_position(F.lit(list(MATCH_LEVELS)), F.col("evidence"))
    pairs = (
        selected_members.join(links, "class_id")
        .join(candidates, F.col("link.class_id") == F.col("match_class"))
        .groupBy(*pair_keys)
        .agg(
            F.min_by(
                F.struct("evidence", "link.days_apart", "link.probability"), level
            ).alias("strictest")
        )
        .withColumns(
            {"listing_1": F.least(*pair_keys), "listing_2": F.greatest(*pair_keys)}
        )
        .join(known_pairs, ["listing_1", "listing_2"], "left_anti")
        .join(homes, "listing_id")
        .join(
            homes.select(
                F.col("listing_id").alias("match_id"), F.struct("*").alias("match")
            ),
            "match_id",
        )
    )
    return pairs.filter(
        F.coalesce(F.col("url") != F.col("match.url"), F.lit(True))
    ).select(
        *[
            "listing_id",
            "platform",
            "match_id",
            F.col("match.platform").alias("match_platform"),
        ],
        *["strictest.evidence", "strictest.days_apart"],
        (F.col("area_m2").cast("bigint") - F.col("match.area_m2")).alias("area_gap"),
        (F.col("price") / F.col("match.price")).alias("price_ratio"),
        "strictest.probability",
    )


def read_homes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the listings' match features and the pairs already matched by a shared photo."""
    *feature_tables, images = read_tables(
        spark, data_dir, "listings", "raw_listings", "localities", "listing_images"
    )
    return build_match_features(*feature_tables), find_shared_photo_pairs(images)


def match_homes_across_portals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group similar listings and link each match group to its candidate originals on other portals.

    A listing has one row per group in which it has candidate matches. ``links`` counts them, and ``evidence`` names
    the matching attributes. ``probability`` is that of the group's most likely original, or null if all candidates
    are later. Use ``expand_matches`` to get individual pairs. Pairs that share a photo are left to
    ``shared_photo_pairs``.
    """
    return score_matches(*read_homes(spark, data_dir))

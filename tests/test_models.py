"""Evaluate the models on held-out data."""

import math
import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from homeledger.models import matching
from homeledger.models.deal_types import infer_deal_types
from homeledger.models.early_exit import early_exit_model
from homeledger.models.markup_recovery import recover_changed_markup
from homeledger.models.segments import locality_segments
from homeledger.models.valuation import (
    Valuation,
    asking_price_model,
    read_listings_with_location,
)
from homeledger.session import run_concurrently
from homeledger.sources.scratch import materialize
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_tables
from tests.support.awkward import FEEDS, JULY, render_detail_page
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    write_tables,
)

MODELS = [
    asking_price_model,
    early_exit_model,
    infer_deal_types,
    locality_segments,
    matching.match_homes_across_portals,
    recover_changed_markup,
]


def test_valuation_beats_baseline_and_ignores_asking_price(spark, sample_dir, tmp_path):
    predictions_df = asking_price_model(spark, sample_dir, str(tmp_path))
    [(holdout_size, baseline_error)] = (
        open_duckdb(sample_dir)
        .sql(
            """WITH usable AS (FROM listings WHERE price > 0 AND area_m2 > 0 AND deal_type_id + property_type_id > 0),
               training AS (FROM usable WHERE published_on < '2025-05-01')
               SELECT count(*), median(abs(area_m2 / price * coalesce(
                   (SELECT median(price / area_m2) FROM training
                    WHERE deal_type_id = u.deal_type_id AND property_type_id = u.property_type_id),
                   (SELECT median(price / area_m2) FROM training)) - 1))
               FROM usable u WHERE published_on >= '2025-05-01'"""
        )
        .fetchall()
    )
    errors = [
        abs(row.predicted_price / row.price - 1) for row in predictions_df.collect()
    ]
    store = TableStore(spark, str(tmp_path))
    assert len(errors) == holdout_size and np.median(errors) < 0.6 * baseline_error
    expected_metrics = {
        "held_out_error": np.median(errors),
        "baseline_error": baseline_error,
    }
    assert store.counts["asking_price_model"] == pytest.approx(
        expected_metrics, rel=0.02
    )

    repriced_df = read_listings_with_location(spark, sample_dir).withColumn(
        "price", F.lit(1)
    )
    rescored_df = Valuation.load(store).value(
        repriced_df.join(predictions_df, "listing_id", "left_semi")
    )
    assert_same_rows(
        rescored_df.select("listing_id", "predicted_price").collect(),
        predictions_df.drop("price").collect(),
    )


def test_early_exit_model_auc_and_calibration(spark, sample_dir, tmp_path):
    result_df = early_exit_model(spark, sample_dir, str(tmp_path))
    expected = """SELECT listing_id, count(*) FILTER (status = 'inactiv' AND valid_to <= published_on + 30) > 0 exited
                  FROM listings JOIN listing_history USING (listing_id)
                  WHERE published_on BETWEEN '2025-04-01' AND '2025-05-31' GROUP BY 1"""
    assert_matches_sql(result_df.drop("probability"), open_duckdb(sample_dir), expected)
    scored = result_df.toPandas()
    positives = scored.exited.sum()
    negatives = (~scored.exited).sum()
    auc = (
        scored.probability.rank()[scored.exited].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc > 0.65
    assert scored.probability.mean() == pytest.approx(scored.exited.mean(), abs=0.05)
    metrics = TableStore(spark, str(tmp_path)).counts["early_exit_model"]
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_early_exit_date_boundaries(spark, tmp_path):
    publish_dates = [
        date(2025, 3, 31),
        date(2025, 4, 1),
        date(2025, 5, 31),
        date(2025, 6, 1),
        None,
    ]
    listings = [
        {"listing_id": i, "price": 1, "published_on": day}
        for i, day in enumerate(publish_dates * 2)
    ]
    active_periods = [
        (i, day or JULY.date(), 29 + i) for i, day in enumerate(publish_dates)
    ]
    history = [
        (i, i, 1, "inactiv", day, day + timedelta(days))
        for i, day, days in active_periods
    ]
    scored_df = early_exit_model(
        spark, write_tables(tmp_path, listings=listings, listing_history=history)
    )
    assert_same_rows(scored_df.drop("probability").collect(), [(1, True), (2, False)])


def test_deal_types_are_inferred(spark, sample_dir):
    result_df = infer_deal_types(spark, sample_dir)
    labels = """SELECT fingerprint, if(lower(deal_type) IN ('vanzare', 'inchiriere'), lower(deal_type), NULL) AS label
                FROM raw_listings WHERE label IS NULL OR scraped_on >= '2025-06-01'"""
    assert_matches_sql(
        result_df.select("fingerprint", "label"), open_duckdb(sample_dir), labels
    )
    predictions = result_df.toPandas()
    labelled = predictions.dropna(subset="label")
    assert (
        len(labelled) < len(predictions)
        and predictions.confidence.between(0.5, 1).all()
    )
    assert (labelled.label == labelled.predicted).mean() > 0.98


def test_segments_are_compact_and_ordered_by_price(spark, sample_dir):
    result_df = locality_segments(spark, sample_dir)
    medians = """SELECT locality_id, count(*) AS listings, median(price / area_m2) AS median_unit_price,
                        median(area_m2) AS median_area
                 FROM listings WHERE price > 0 AND area_m2 > 0
                 AND (deal_type_id, 'deal_type', 'vanzare') IN (FROM lookups)
                 AND (property_type_id, 'property_type', 'Apartament') IN (FROM lookups) GROUP BY 1"""
    assert_matches_sql(result_df.drop("segment"), open_duckdb(sample_dir), medians)
    localities = result_df.toPandas()
    features = np.log(localities[["median_unit_price", "median_area", "listings"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(localities.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.median_unit_price.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == localities.segment).all()
    assert distances.min(axis=1).sum() < 0.5 * features.size


@pytest.mark.parametrize("is_empty", [False, True])
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, tmp_path, is_empty
):
    data_dir = write_tables(tmp_path) if is_empty else awkward_dir
    runs = [lambda job=job: job(spark, data_dir).toPandas() for job in MODELS]
    results = pd.concat(run_concurrently(spark, *runs), axis=1)
    assert results.empty == is_empty
    for column in ("predicted_price", "probability", "confidence"):
        values = results[column].to_numpy(float)
        assert np.all(values[~np.isnan(values)] > 0) and not np.isinf(values).any()


@pytest.fixture(scope="module")
def reposted_dir(tmp_path_factory):
    """Synthetic listings skewed towards one locality. IDs below 150 are reposted with an ID offset of 10000."""
    rng = random.Random(5)
    homes = [
        {
            "listing_id": i,
            "locality_id": rng.choice([0, rng.randrange(30)]),
            "area_m2": rng.randint(35, 110),
            "floor": str(rng.randrange(8)),
            "price": rng.randint(500, 1500) * 100,
            "published_on": date(2025, 1, 1) + timedelta(rng.randrange(200)),
            "platform": rng.choice(["portal_a", "portal_b"]),
        }
        for i in range(900)
    ]
    homes += [
        home
        | {
            "listing_id": home["listing_id"] + 10_000,
            "area_m2": rng.choice([home["area_m2"] + rng.randint(-2, 2)] * 19 + [None]),
            "price": round(home["price"] * rng.choice([1, rng.uniform(0.96, 1.04)])),
            "published_on": home["published_on"] + timedelta(rng.randint(0, 8)),
            "platform": "portal_b" if home["platform"] == "portal_a" else "portal_a",
        }
        for home in homes[:150]
    ]
    rows = [home | {"fingerprint": str(home["listing_id"])} for home in homes]
    return write_tables(
        tmp_path_factory.mktemp("reposted"), listings=rows, raw_listings=rows
    )


def matched_pairs(spark, data_dir):
    match_groups_df = materialize(matching.match_homes_across_portals(spark, data_dir))
    return matching.expand_matches(
        match_groups_df, *matching.read_homes(spark, data_dir)
    )


@pytest.fixture(scope="module")
def reposted_pairs(spark, reposted_dir):
    return materialize(matched_pairs(spark, reposted_dir))


def test_reposts_are_detected_with_calibrated_probabilities(reposted_pairs):
    pairs = reposted_pairs.toPandas()
    is_true_match = (pairs.listing_id - pairs.match_id).abs() == 10_000
    is_predicted_match = pairs.probability > 0.5
    assert len(
        {frozenset(pair) for pair in zip(pairs.listing_id, pairs.match_id)}
    ) == len(pairs)
    assert (is_true_match & is_predicted_match).sum() > 0.9 * 150 and is_true_match[
        is_predicted_match
    ].mean() > 0.8
    assert pairs.probability.sum() == pytest.approx(is_true_match.sum(), rel=0.2)


def test_candidate_pairs_match_brute_force_search(spark, reposted_dir, reposted_pairs):
    def in_same_bucket(left, right, tolerance):
        return any(
            math.floor(left / (2 * tolerance) + s)
            == math.floor(right / (2 * tolerance) + s)
            for s in (0, 0.5)
        )

    def compare_features(left, right):
        areas = left.area_m2, right.area_m2
        return {
            "price": left.price == right.price,
            "details": left.details == right.details,
            "near_price": in_same_bucket(
                math.log(left.price),
                math.log(right.price),
                math.log(1 + matching.PRICE_TOLERANCE),
            ),
            "near_area": None not in areas
            and in_same_bucket(*areas, matching.AREA_TOLERANCE_M2),
        }

    features_df = matching.build_match_features(
        *read_tables(spark, reposted_dir, "listings", "raw_listings", "localities")
    )
    homes = features_df.toPandas().astype(object).replace({np.nan: None}).itertuples()
    candidates = []
    for earlier, later in combinations(
        sorted(homes, key=lambda home: (home.day, home.platform)), 2
    ):
        if later.market == earlier.market and later.platform != earlier.platform:
            comparison = compare_features(later, earlier)
            levels = [
                level
                for level, features in matching.MATCH_LEVELS.items()
                if all(map(comparison.get, features))
            ]
            if levels:
                candidates.append(
                    (
                        later.listing_id,
                        earlier.listing_id,
                        earlier.platform,
                        levels[0],
                        later.day - earlier.day,
                    )
                )

    def recency_weight(days):
        return 1 / (1 + (days / matching.RECENCY_HALF_WEIGHT_DAYS) ** 2)

    markets = dict(features_df.select("listing_id", "market").collect())
    market_sizes = Counter(markets.values())
    observed = Counter()
    control = Counter()
    strata = [
        (level, (market_sizes[markets[listing_id]].bit_length() - 1) // 2)
        for listing_id, _, _, level, _ in candidates
    ]
    for stratum, (*_, days) in zip(strata, candidates):
        observed[stratum] += recency_weight(days)
        control[stratum] += recency_weight(days - matching.CONTROL_DAYS) * np.heaviside(
            days - matching.CONTROL_DAYS, 0.5
        )
    odds = {
        stratum: (max(observed[stratum] - control[stratum], 0) + 0.5)
        / (control[stratum] + 0.5)
        for stratum in strata
    }
    actual_df = reposted_pairs.select(
        "listing_id",
        "match_id",
        "match_platform",
        "evidence",
        "days_apart",
        "probability",
    )
    expected = [
        (*pair, float(1 - 1 / (1 + odds[stratum] * recency_weight(pair[-1]))))
        for stratum, pair in zip(strata, candidates)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_match_output_grows_linearly_with_block_size(spark, tmp_path):
    def count_rows_and_links(num_listings):
        rows = [
            {
                "listing_id": i,
                "fingerprint": str(i),
                "locality_id": 1,
                "price": 10**6 + i,
                "area_m2": 50,
            }
            | {"platform": "ab"[i % 2], "published_on": date(2025, 1, 1 + i % 25)}
            for i in range(num_listings)
        ]
        data_dir = write_tables(
            tmp_path / str(num_listings), listings=rows, raw_listings=rows
        )
        members = matching.match_homes_across_portals(spark, data_dir).collect()
        assert {row.links for row in members} == {num_listings // 2}
        return len(members), sum(len(row.originals or ()) for row in members)

    (row_count, link_count), doubled_counts = count_rows_and_links(
        400
    ), count_rows_and_links(800)
    assert doubled_counts == (2 * row_count, link_count)


def test_matching_does_not_broadcast_exploded_rows_from_small_files(
    spark, reposted_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        matching, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(matching.match_homes_across_portals(spark, reposted_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    path, explode_ancestors = [], set()
    for indent, node in re.findall(r"^([ :+-]*)(\w+)", plans, re.MULTILINE):
        path = [entry for entry in path if entry[0] < len(indent)] + [
            (len(indent), node)
        ]
        if node == "Generate":
            explode_ancestors.update(name for _, name in path)
    assert (
        "Exchange" in explode_ancestors and "BroadcastExchange" not in explode_ancestors
    )


def test_matching_keeps_all_eligible_candidates(spark, tmp_path):
    # Synthetic near-duplicate listings. 6 shares a photo with 4 and a URL with 5, its two closest candidates by date.
    listing_specs = {
        1: ("a", 0),
        2: ("a", 1),
        3: ("a", 1),
        4: ("a", 2),
        5: ("a", 3),
        6: ("b", 3),
        7: ("b", 3),
    }
    rows = [
        {
            "listing_id": listing_id,
            "fingerprint": str(listing_id),
            "locality_id": 1,
            "price": 900,
            "area_m2": 50,
        }
        | {
            "platform": platform,
            "published_on": date(2025, 1, 1 + day),
            "url": f"ad {5 if listing_id == 6 else listing_id}",
        }
        for listing_id, (platform, day) in listing_specs.items()
    ]
    images = [(1, 4, "kitchen", 0), (2, 6, "kitchen", 0)]
    data_dir = write_tables(
        tmp_path, listings=rows, raw_listings=rows, listing_images=images
    )
    pairs_df = matched_pairs(spark, data_dir).select("listing_id", "match_id")
    assert_same_rows(
        pairs_df.collect(), set(product([6, 7], range(1, 6))) - {(6, 4), (6, 5)}
    )


def test_later_reposts_score_lower_and_shared_photo_pairs_are_not_scored(
    spark, tmp_path
):
    listing_specs = {1: ("a", 0), 2: ("b", 2), 3: ("c", 60), 4: ("a", 0), 5: ("b", 1)}
    rows = [
        {
            "listing_id": listing_id,
            "fingerprint": str(listing_id),
            "locality_id": listing_id // 4,
            "price": 900,
            "area_m2": 50,
        }
        | {"platform": platform, "published_on": date(2025, 1, 1) + timedelta(day)}
        for listing_id, (platform, day) in listing_specs.items()
    ]
    images = [(1, 4, "kitchen", 0), (2, 5, "kitchen", 0)]
    data_dir = write_tables(
        tmp_path, listings=rows, raw_listings=rows, listing_images=images
    )
    pairs = matched_pairs(spark, data_dir).collect()
    scores = {(row.listing_id, row.match_id): row.probability for row in pairs}
    assert (
        set(scores) == {(2, 1), (3, 1), (3, 2)}
        and scores[2, 1] > scores[3, 2] > scores[3, 1] > 0
    )


def test_reposts_match_on_initial_price_regardless_of_price_changes(spark, tmp_path):
    # (portal, initial price, current price). Listing 3 matches listing 1 on current price but not on initial price.
    listing_specs = {1: ("a", 1_000, 700), 2: ("b", 1_000, 1_300), 3: ("c", 2_000, 700)}
    listings = [
        {
            "listing_id": listing_id,
            "fingerprint": str(listing_id),
            "locality_id": 1,
            "price": current_price,
            "area_m2": 50,
        }
        | {"published_on": date(2025, 1, listing_id)}
        for listing_id, (_, _, current_price) in listing_specs.items()
    ]
    raw_listings = [
        {"fingerprint": str(listing_id), "platform": platform, "price": initial_price}
        for listing_id, (platform, initial_price, _) in listing_specs.items()
    ]
    pairs_df = matched_pairs(
        spark, write_tables(tmp_path, listings=listings, raw_listings=raw_listings)
    )
    assert_same_rows(
        pairs_df.select("listing_id", "match_id", "price_ratio").collect(),
        [(2, 1, 1.0)],
    )


def test_recovers_rare_template_and_renamed_links_in_large_crawl(spark, tmp_path):
    # Synthetic pages, some with CSS classes renamed to made-up values.
    common_html = '<h3 class="css-j7prh4">1 €</h3>'
    rare_html = '<aside><h3 class="css-j7prh4">2 €</h3></aside>'
    search_html = '<main><a class="css-1tqlkj0" href="/ad">ad</a></main>'
    crawl = [("detail", common_html)] * 6_000 + [
        ("detail", rare_html),
        ("search", search_html),
    ] * 50
    crawl += [
        ("detail", rare_html.replace("css-j7prh4", "new")),
        ("search", search_html.replace("css-1tqlkj0", "new")),
    ] * 10
    pages = [
        (i, 1, kind, "u", "u", html, None, JULY) for i, (kind, html) in enumerate(crawl)
    ]
    recovered_df = recover_changed_markup(
        spark, write_tables(tmp_path, feeds=FEEDS, fetched_pages=pages)
    )
    assert_same_rows(
        recovered_df.select("field", "value").collect(),
        [("price_text", "2 €"), ("hrefs", "/ad")] * 10,
    )


def test_recovers_renamed_fields_without_false_positives_for_missing_fields(
    spark, tmp_path
):
    # Synthetic listings; every fifth page has the portal's CSS classes renamed to made-up values.
    renames = {
        "css-j7prh4": "new-price",
        "css-1g5nan": "new-city",
        "css-odhutu": "new-line",
        "a font-semibold": "new",
    }
    rng, pages, expected = random.Random(2), [], []
    for i in range(400):
        feed_id, is_renamed = rng.choice([1, 2]), i % 5 == 0
        listing = {
            "city_text": f"Oraș {i}",
            "county_text": "Olt",
            "price_text": rng.choice([f"{i} €", f"{i} lei", None]),
            "lines": [f"Etaj: {i}", "Firma"][: rng.randint(1, 2)],
            "floor_text": rng.choice([f"{i} / 9", None]),
            "year_text": rng.choice([f"{1600 + i}", None]),
        }
        html = render_detail_page(FEEDS[feed_id - 1][1], listing)
        for old, new in renames.items() if is_renamed else ():
            html = html.replace(old, new)
        pages.append((i, feed_id, "detail", "u", "u", html, None, JULY))
        for field in (
            ("city_text", "price_text", "lines")
            if feed_id == 1
            else ("floor_text", "year_text")
        ):
            values = listing[field] if field == "lines" else [listing[field]]
            expected += [(i, field, value) for value in values if is_renamed and value]
    recovered_df = recover_changed_markup(
        spark, write_tables(tmp_path, feeds=FEEDS, fetched_pages=pages + pages[:20])
    )
    assert_same_rows(
        recovered_df.select("fetch_id", "field", "value").collect(), expected
    )


def test_recovers_only_renamed_prices_from_realistic_crawl(spark, sample_dir):
    renamed = """SELECT DISTINCT fetch_id, 'price_text' FROM fetched_pages
                 WHERE kind = 'detail' AND feed_id = 1 AND fetch_error IS NULL AND html LIKE '%css-9zq2wv%'"""
    recovered_df = recover_changed_markup(spark, sample_dir).select("fetch_id", "field")
    assert_same_rows(
        recovered_df.collect(), open_duckdb(sample_dir).sql(renamed).fetchall()
    )

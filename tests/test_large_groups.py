"""Skew-aware operators match the results of their naive equivalents while keeping tasks balanced."""

import random
import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.operators import skew
from homeledger.operators.components import connected_components
from homeledger.operators.keys import filter_new_rows, with_new_ids
from homeledger.operators.ordered import OrderedGroups, with_next_event_time
from homeledger.operators.quantiles import Quantile, aggregate_with_quantiles
from homeledger.operators.refresh import classify_listings
from homeledger.operators.scraping import parse_feed_pages
from homeledger.plans import cleaning, scraping
from homeledger.reports import comparables, photos, spellings, spellings_sql, timelines
from homeledger.sources.tables import read_table
from tests.support.tables import assert_matches_sql, open_duckdb, write_tables


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def crowded():
    """Skewed (key, order, value) rows, half of them with key 0. Order values are clustered, with extreme outliers."""
    rng = random.Random(3)
    orders = [*rng.sample(range(5000), 597), -(2**62), 2**62, 2**62 + 1]
    return [
        (rng.choice([0, rng.randrange(80)]), order, rng.choice([7, rng.randrange(99)]))
        for order in orders
    ]


@pytest.mark.parametrize("listed_groups", [skew.MAX_LISTED_GROUPS, 1])
def test_sliced_windows_match_unsliced_windows(
    spark, crowded, tiny_tasks, monkeypatch, capsys, listed_groups
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed_groups)
    df = spark.createDataFrame(crowded, "key int, order bigint, value int")
    annotated_df = OrderedGroups(df, ["key"], ["order"]).annotate(
        df,
        previous=["order"],
        sums_before={"before": F.col("value")},
        totals={"total": F.col("value")},
        firsts={"opening": F.nullif("value", F.lit(7))},
    )
    assert "_slice" in get_query_plan(annotated_df, capsys)
    actual = annotated_df.collect()
    assert len(actual) == len(crowded)
    for row in actual:
        group = {order: value for key, order, value in crowded if key == row.key}
        preceding = [order for order in group if order < row.order]
        assert (row.previous.order if row.previous else None) == max(
            preceding, default=None
        )
        assert (row.before, row.total) == (
            sum(map(group.get, preceding)),
            sum(group.values()),
        )
        assert row.opening == (None if group[min(group)] == 7 else group[min(group)])


def test_next_event_time_slices_hot_key_within_one_second(
    spark, crowded, tiny_tasks, settings, capsys
):
    # Start of the one-hour DST gap in the session time zone set below.
    start = datetime(2025, 3, 30, 3)
    timed_rows = [
        (key, start + timedelta(microseconds=order % 400 - 200))
        for key, order, _ in crowded
    ]
    timed_rows += [
        (0, start + timedelta(minutes=minutes)) for minutes in (20, 30, 70, 80, 90)
    ]
    queries = timed_rows[::2]
    events = timed_rows[1::2]
    with settings({"spark.sql.session.timeZone": "Europe/Bucharest"}):
        input_dfs = [
            spark.createDataFrame(rows, "key int, at timestamp_ntz")
            for rows in (queries, events)
        ]
        result_df = with_next_event_time(*input_dfs, ["key"], "at", "next")
        assert "_slice" in get_query_plan(result_df, capsys)
        actual = result_df.collect()
    assert sorted((row.key, row.at) for row in actual) == sorted(queries)
    for row in actual:
        assert row.next == min(
            (ts for key, ts in events if key == row.key and ts > row.at), default=None
        )


def test_quantiles_of_skewed_groups_are_exact(spark, crowded, tiny_tasks):
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    df = spark.createDataFrame(
        [*crowded, (0, 0, None)], "key int, order bigint, value int"
    )
    quantiles = {
        f"q{i}": Quantile("value", probability)
        for i, probability in enumerate(probabilities)
    }
    actual = aggregate_with_quantiles(
        df, ["key"], quantiles, F.count("value")
    ).collect()
    assert {row.key for row in actual} == {key for key, _, _ in crowded}
    for key, size, *values in actual:
        group = [value for row_key, _, value in crowded if row_key == key]
        assert (size, values) == (
            len(group),
            pytest.approx(np.quantile(group, probabilities)),
        )


def test_new_ids_are_distinct_dense_and_independent_of_partitioning(spark):
    df = spark.range(20_000).select((F.col("id") / 3).cast("int").alias("key"), "id")
    rows = sorted(with_new_ids(df, "new", 500, ["key", "id"]).collect())
    repartitioned_rows = sorted(
        with_new_ids(df.repartition(5), "new", 500, ["key", "id"]).collect()
    )
    ids = [row.new for row in rows]
    assert rows == repartitioned_rows
    assert len(set(ids)) == 20_000 and 500 < min(ids) and max(ids) < 500 + 1.3 * 20_000
    assert all(
        first.new < second.new
        for first, second in zip(rows, rows[1:])
        if first.key == second.key
    )


def test_connected_components_of_chains_stars_and_rings(spark):
    chain = range(150)
    star = range(1000, 1400)
    ring = random.Random(1).sample(range(-99, 0), 30)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 1200) for leaf in star],
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    members = {}
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "source long, target long")
    )
    for vertex, component in components_df.collect():
        members.setdefault(component, []).append(vertex)
    assert sorted(map(sorted, members.values())) == [
        sorted(ring),
        list(chain),
        list(star),
    ]


def test_blocking_limits_candidate_pairs_for_names_with_common_suffix(spark):
    rng = random.Random(2)
    names = [
        ("".join(rng.choices("abcdefgh", k=8)) + " de pe valea lunga de jos",)
        for _ in range(400)
    ]
    new_df, stored_df = (
        spark.createDataFrame(half, ["city"]) for half in (names[:200], names[200:])
    )
    pairs_df = spellings.with_blocking_keys(new_df, "city", True).join(
        spellings.with_blocking_keys(stored_df, "city", False), "key"
    )
    assert pairs_df.count() < 2_000


def test_finds_all_misspellings_of_short_and_long_names(spark, tmp_path):
    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "1", "2"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    rng = random.Random(4)
    names = ["".join(rng.choices("123", k=length)) for length in [*range(40), 300] * 3]
    counties = [(i, f"C{i}") for i in range(16)]
    localities = [(i, len(name) // 4 % 16, name) for i, name in enumerate(names)]
    pending = [
        {"county": f"C{county_id}", "city": add_typos(name), "processed": False}
        for _, county_id, name in localities * 4
    ]
    data_dir = write_tables(
        tmp_path, raw_listings=pending, counties=counties, localities=localities
    )
    result_df = spellings.misspelt_localities(spark, data_dir)
    assert (
        assert_matches_sql(
            result_df, open_duckdb(data_dir), spellings_sql.MISSPELT_LOCALITIES
        )
        > 200
    )


def test_aqe_splits_skewed_join_when_most_listings_share_a_url(spark, settings, capsys):
    url = (
        F.when(F.col("id") < 40_000, "promoted")
        .otherwise(F.col("id").cast("string"))
        .alias("url")
    )
    ids_df = spark.range(0, 60_000, numPartitions=8)
    filler_cols = [
        F.xxhash64("id").alias(name)
        for name in ("listing_id", "price", "active_history_id")
    ]
    candidates_df = ids_df.select(url, *filler_cols)
    observations_df = ids_df.select(
        url,
        *[
            F.col("id").alias(name)
            for name in ("check_id", "checked_at", "observed_price")
        ],
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(skew_join_conf):
        actions_df = classify_listings(candidates_df, observations_df)
        assert len(actions_df.collect()) == 60_000
        assert "skew=true" in get_query_plan(actions_df, capsys)


def test_table_is_broadcast_only_below_file_size_threshold(
    spark, small_dir, settings, monkeypatch, capsys
):
    def is_broadcast(df):
        return "Broadcast" in get_query_plan(
            localities_df.join(skew.broadcast_if_small(df), "county_id"), capsys
        )

    localities_df, counties_df = (
        read_table(spark, small_dir, table) for table in ("localities", "counties")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(counties_df)
        assert not is_broadcast(spark.range(5).toDF("county_id"))
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
        assert not is_broadcast(counties_df)


def test_small_batch_prefilters_existing_keys_before_shuffle(spark, small_dir, capsys):
    batch_df = read_table(spark, small_dir, "listings").select("listing_id")
    large_df = spark.range(10**12).withColumnRenamed("id", "listing_id")
    operators = re.findall(
        r"[+:]- (\w+(?: Left\w+)?)",
        get_query_plan(filter_new_rows(batch_df, large_df, ["listing_id"]), capsys),
    )
    operators_above_scan = [
        name for name in operators[: operators.index("Range")] if name != "Project"
    ]
    assert operators_above_scan[-1] == "BroadcastHashJoin LeftSemi"


@pytest.mark.parametrize(
    "job", [timelines.top_price_drops, comparables.comparable_listings]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, capsys, job
):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, small_dir), capsys)
    )


def test_placeholder_images_are_limited_before_shuffle(spark, capsys):
    images_df = spark.createDataFrame([(1, "a")], "listing_id bigint, image_url string")
    assert "row_number(), 11, Partial" in get_query_plan(
        photos.collect_listings_per_photo(images_df), capsys
    )


def test_cleaning_job_prunes_columns_and_avoids_python_udfs(spark, small_dir, capsys):
    plan = get_query_plan(cleaning.parse_floors(spark, small_dir), capsys)
    assert (
        "struct<text_id:bigint,feed_id:bigint,lines:array<string>,floor_text:string>"
        in plan
    )
    assert not re.search("Python|Arrow", plan)


def test_html_from_many_files_uses_predicate_pushdown_and_is_never_shuffled(
    spark, small_dir, tmp_path, capsys
):
    for table, df in zip(
        ("fetched_pages", "feeds"), scraping.read_crawl(spark, small_dir)
    ):
        df.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    plan = get_query_plan(scraping.scrape_counts(spark, str(tmp_path)), capsys)
    assert "EqualTo(kind,detail)" in plan and "EqualTo(kind,search)" in plan
    assert not re.search(r"Exchange\nInput .*html", plan)


def test_html_of_unknown_size_is_never_shuffled(spark, small_dir, capsys):
    pages_df, feeds_df = scraping.read_crawl(spark, small_dir)
    micro_batch_df = spark.createDataFrame([], pages_df.schema)
    assert not re.search(
        r"Exchange\nInput .*html",
        get_query_plan(parse_feed_pages(micro_batch_df, feeds_df), capsys),
    )
    assert re.search(
        r"Exchange\nInput .*html",
        get_query_plan(parse_feed_pages(pages_df, feeds_df), capsys),
    ), "one small file is spread"


def test_search_and_detail_pages_are_read_in_one_scan(spark, small_dir, capsys):
    plan = get_query_plan(
        parse_feed_pages(*scraping.read_crawl(spark, small_dir)), capsys
    )
    assert len(re.findall("ReadSchema: .*html", plan)) == 1

"""End-to-end runs match a sequential DuckDB reference implementation and recover from failures."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from homeledger.plans import backfill, normalizing, recovery, refreshing, runs
from homeledger.plans.quarantine import SKIPPED_LISTINGS
from homeledger.plans.refreshing_sql import RECHECK_CANDIDATES, REPLAYED_HISTORY
from homeledger.reports.audits import audit_warehouse
from homeledger.sources.schemas import WAREHOUSE_SCHEMAS
from homeledger.sources.tables import read_tables
from homeledger.sources.warehouse import Warehouse
from tests.support.awkward import FEEDS, JULY, render_detail_page
from tests.support.slow_warehouse import (
    DESCRIBED_LISTINGS,
    VERSIONED_HISTORY,
    SlowWarehouse,
)
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    write_table,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_refresh_prices(spark, data_dir):
    reference = SlowWarehouse(data_dir).read_pages()
    reference.refresh_from_pages()
    history_df = refreshing.refresh_prices(spark, data_dir)
    assert_matches_sql(
        history_df, *reference.select(VERSIONED_HISTORY, history_df.columns)
    )


def test_full_run_handles_empty_input(spark, tmp_path):
    assert runs.full_run(spark, write_tables(tmp_path)).isEmpty()


def test_refresh_without_listings_reports_zero_counts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", observations=[(1, "u", 100, None, JULY)])
    assert refreshing.merge_history(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert set(Warehouse(spark, str(tmp_path / "out")).counts["refresh"].values()) == {
        0
    }


def test_interrupted_run_commits_no_partial_stage_and_resumes(
    spark, awkward_dir, tmp_path, caplog
):
    def get_row_counts(phase):
        is_open = {
            "raw_listings": "NOT processed",
            "listing_history": "status = 'activ'",
        }
        return [
            (phase, table, *row)
            for table in WAREHOUSE_SCHEMAS
            for row in reference.run(
                f"SELECT count(*), count_if({is_open.get(table, False)}) FROM {table}"
            ).fetchall()
        ]

    reference = SlowWarehouse(awkward_dir).read_pages()
    reference.ingest()
    expected = get_row_counts("stopped")
    reference.normalize()
    reference.refresh_from_pages()
    expected += get_row_counts("resumed") + get_row_counts("repeated")

    assert_same_rows(
        recovery.resume_full_run(spark, awkward_dir, str(tmp_path)).collect(), expected
    )
    assert "stopped before writing" in caplog.text
    assert (
        len(list((tmp_path / "counties").iterdir())) == 2
    ), "the stopped run had not begun to write"


def test_initial_load_matches_reference_and_passes_audit(spark, data_dir, tmp_path):
    reference = SlowWarehouse(data_dir, with_stored_tables=False)
    reference.land("FROM given_scraped_listings")
    reference.normalize()
    listings_df = runs.initial_load(spark, data_dir, str(tmp_path))
    without_ids_df = listings_df.drop("listing_id")
    row_count = assert_matches_sql(
        without_ids_df, *reference.select(DESCRIBED_LISTINGS, without_ids_df.columns)
    )
    assert (
        listings_df.filter(F.col("listing_id") > 0)
        .select("listing_id")
        .distinct()
        .count()
        == row_count
    )
    assert {
        row.violations for row in audit_warehouse(spark, str(tmp_path)).collect()
    } == {0}
    assert Warehouse(spark, str(tmp_path)).read_unsettled("raw_listings").isEmpty()


def run_daily_reference(data_dir):
    reference = SlowWarehouse(data_dir)
    days_sql = "SELECT scraped_on FROM scraped_listings UNION SELECT checked_at::DATE FROM observations ORDER BY 1"
    for (day,) in reference.run(days_sql).fetchall():
        reference.land(f"FROM given_scraped_listings WHERE scraped_on = '{day}'")
        reference.normalize()
        reference.refresh(f"FROM given_observations WHERE checked_at::DATE = '{day}'")
    return reference


def assert_backfilled(spark, data_dir, root):
    reference = run_daily_reference(data_dir)
    history_df = backfill.backfill_days(spark, data_dir, root).drop("stored_id")
    history_sql = f"FROM ({VERSIONED_HISTORY}) WHERE listing_price IS NOT NULL"
    assert_matches_sql(history_df, *reference.select(history_sql, history_df.columns))
    listings_df = normalizing.normalize_warehouse(spark, data_dir, root).drop(
        "stored_id", "processed"
    )
    assert_matches_sql(
        listings_df, *reference.select(DESCRIBED_LISTINGS, listings_df.columns)
    )


def test_backfill_matches_daily_runs(spark, sample_dir):
    history_df = backfill.backfill_days(spark, sample_dir)
    history_sql = f"FROM ({VERSIONED_HISTORY}) WHERE listing_price IS NOT NULL"
    assert_matches_sql(
        history_df,
        *run_daily_reference(sample_dir).select(history_sql, history_df.columns),
    )


def test_backfill_classifies_rows_with_missing_type_like_daily_runs(
    spark, awkward_dir, tmp_path
):
    assert_backfilled(spark, awkward_dir, str(tmp_path))


def test_backfill_resumes_after_last_completed_day(spark, awkward_dir, tmp_path):
    class FailingWarehouse(Warehouse):
        def append(self, table, rows, instead_of=()):
            if table == "listing_history" and "backfilled_through" in self.marks:
                raise OSError("made-up storage failure")
            return super().append(table, rows, instead_of)

    failing_warehouse = FailingWarehouse(spark, str(tmp_path)).complete_from(
        awkward_dir
    )
    with pytest.raises(OSError, match="made-up"):
        backfill.backfill(
            failing_warehouse,
            *read_tables(spark, awkward_dir, "scraped_listings", "observations"),
            2,
        )

    reopened_warehouse = Warehouse(spark, str(tmp_path))
    assert reopened_warehouse.read("raw_listings").agg(F.max("scraped_on")).first()[
        0
    ] == date(2025, 7, 2)
    assert_backfilled(spark, awkward_dir, str(tmp_path))


def copy_filtered_tables(data_dir, target_dir, **conditions):
    """Copy all tables to `target_dir`, filtering each table named in `conditions` by its SQL predicate."""
    shutil.copytree(data_dir, target_dir, copy_function=shutil.copyfile)
    for table, condition in conditions.items():
        rows = open_duckdb(data_dir).sql(f"FROM {table} WHERE {condition}").fetchall()
        write_table(target_dir / f"{table}.parquet", table, rows)
    return str(target_dir)


def test_second_replay_processes_late_arriving_observations(
    spark, awkward_dir, tmp_path
):
    early_dir = copy_filtered_tables(
        awkward_dir, tmp_path / "early", observations="check_id % 3 > 0"
    )
    refreshing.replay_history(spark, early_dir, str(tmp_path / "out"))
    history_df = refreshing.replay_history(spark, awkward_dir, str(tmp_path / "out"))
    assert_matches_sql(history_df, open_duckdb(awkward_dir), REPLAYED_HISTORY)


def make_scraped_record(record_id, url, day):
    home = {
        "county": "Olt",
        "city": url,
        "price": 100,
        "platform": "portal_a",
        "image_urls": "",
    }
    return home | {
        "record_id": record_id,
        "feed_id": 1,
        "url": url,
        "scraped_on": date(2025, 7, day),
    }


def checked(url, price, day, hour, error=None):
    return day * 100 + hour, url, price, error, datetime(2025, 7, day, hour)


def test_second_backfill_processes_late_arriving_records_and_observations(
    spark, tmp_path
):
    records = [make_scraped_record(1, "a", 1)]
    observations = [
        checked("a", 100, 2, 9),
        checked("a", 95, 3, 9),
        checked("b", 50, 1, 8),
        checked("b", 70, 3, 8),
    ]
    early_dir = write_tables(
        tmp_path / "early", scraped_listings=records, observations=observations
    )
    backfill.backfill_days(spark, early_dir, str(tmp_path / "out"))
    records = [*records, make_scraped_record(2, "b", 2)]
    observations = [*observations, checked("a", 80, 2, 18)]
    data_dir = write_tables(
        tmp_path / "all", scraped_listings=records, observations=observations
    )
    assert_backfilled(spark, data_dir, str(tmp_path / "out"))
    assert Warehouse(spark, str(tmp_path / "out")).read("listing_history").count() == 5


def test_replay_can_ignore_failed_checks_and_preserves_intervening_refresh(
    spark, tmp_path
):
    def run_job(job, *observations):
        data_dir = write_tables(
            tmp_path / f"data-{observations[0][0]}",
            raw_listings=[{"fingerprint": "f", "url": "u"}],
            listings=[{"listing_id": 1, "price": 100, "fingerprint": "f"}],
            listing_history=[(1, 1, 100, "activ", date(2025, 6, 1), None)],
            observations=observations,
        )
        history_df = job(spark, data_dir, str(tmp_path / "out"), ignore_errors=True)
        return [
            (row.price, row.valid_to and row.valid_to.day)
            for row in sorted(history_df.collect())
        ]

    failed_day_checks = [checked("u", 10, 1, 8), checked("u", None, 1, 9, "timeout")]
    assert run_job(
        refreshing.replay_history, *failed_day_checks, checked("u", 90, 3, 9)
    ) == [(100, 3), (90, None)]
    assert run_job(refreshing.merge_history, checked("u", 70, 9, 9)) == [
        (100, 3),
        (90, 9),
        (70, None),
    ]
    assert run_job(refreshing.replay_history, checked("u", 95, 2, 9)) == [
        (100, 2),
        (95, 3),
        (90, 9),
        (70, None),
    ]


def test_refresh_ignoring_errors_skips_listings_whose_latest_fetch_failed(
    spark, data_dir, tmp_path
):
    reference = SlowWarehouse(data_dir).read_pages()
    latest = """FROM probes JOIN pages USING (fetch_id, url)
                QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1"""
    reference.set(
        "states",
        f"SELECT listing_id, url, state FROM ({RECHECK_CANDIDATES}) JOIN ({latest}) USING (url)",
    )
    reference.refresh(
        f"""SELECT fetch_id AS check_id, url, observed_price, max(fetched_at) OVER () AS checked_at
            FROM ({latest}) QUALIFY state <> 'error'"""
    )
    history_df = refreshing.refresh_ignoring_errors(spark, data_dir, str(tmp_path))
    expected = f"FROM ({VERSIONED_HISTORY}) LEFT JOIN states USING (listing_id)"
    assert_matches_sql(history_df, *reference.select(expected, history_df.columns))

    warehouse = Warehouse(spark, str(tmp_path))
    skipped_df = warehouse.read(SKIPPED_LISTINGS).dropna().select("listing_id", "url")
    count = assert_matches_sql(
        skipped_df,
        reference.database,
        "SELECT listing_id, url FROM states WHERE state = 'error'",
    )
    assert warehouse.counts["refresh"]["skipped"] == count > 0


def test_refresh_without_new_prices_does_not_rewrite_listings(
    spark, awkward_dir, tmp_path
):
    data_dir = copy_filtered_tables(
        awkward_dir, tmp_path / "data", observations="observed_price IS NULL"
    )
    assert (
        not refreshing.merge_history(spark, data_dir, str(tmp_path / "out"))
        .filter("change = 'closed'")
        .isEmpty()
    )
    assert not (tmp_path / "out" / "listings").exists()


def test_restart_picks_up_new_pages_at_same_path_and_changed_photo_hosts(
    spark, tmp_path
):
    def write_crawl(*cities):
        links = "".join(f'<a class="css-1tqlkj0" href="/{city}">' for city in cities)
        pages = [(0, 1, "search", "s", "s", links, None, JULY)]
        for fetch_id, city in enumerate(cities, 1):
            ad = {
                "city_text": city,
                "county_text": "Olt",
                "price_text": "5",
                "image_srcs": ["my_cdn/1", "my-cdn/2"],
            }
            url = f"https://a.example/{city}"
            pages.append(
                (
                    fetch_id,
                    1,
                    "detail",
                    url,
                    url,
                    render_detail_page("portal_a", ad),
                    None,
                    JULY,
                )
            )
        write_table(tmp_path / "data" / "fetched_pages.parquet", "fetched_pages", pages)

    data_dir = write_tables(tmp_path / "data", feeds=FEEDS)
    root = str(tmp_path / "out")
    write_crawl("Sat")
    with pytest.raises(recovery.InjectedFailure):
        failing_warehouse = recovery.FaultInjectingWarehouse(spark, root).complete_from(
            data_dir
        )
        runs.run_pipeline(
            failing_warehouse, *read_tables(spark, data_dir, "fetched_pages", "feeds")
        )
    write_crawl("Sat", "Oras")
    listings_df = runs.full_run(
        spark, data_dir, root, photo_tests={"portal_a": [["my_cdn"]]}
    )
    assert_same_rows(
        listings_df.select("city", "image_rows").collect(), [("Sat", 0), ("Oras", 1)]
    )


def test_bootstrap_creates_only_missing_tables(spark, small_dir):
    existing_tables = ("raw_listings", "counties", "localities")
    database = open_duckdb(small_dir)
    source_tables = {table: database.table(table) for table in WAREHOUSE_SCHEMAS}
    expected = [
        (
            table,
            table not in existing_tables,
            len(rows) if table in existing_tables else 0,
            ",".join(rows.columns),
        )
        for table, rows in source_tables.items()
    ]
    assert_same_rows(runs.bootstrap_tables(spark, small_dir).collect(), expected)


def test_pipeline_does_not_stage_unchecked_listings_or_unused_fingerprints(
    spark, awkward_dir
):
    page_columns = set()
    action_columns = set()
    actions = set()

    class SpyWarehouse(Warehouse):
        def stage(self, rows):
            staged_df = super().stage(rows)
            if "kind" in staged_df.columns:
                page_columns.update(staged_df.columns)
            if "action" in staged_df.columns:
                action_columns.update(staged_df.columns)
                actions.update(row.action for row in staged_df.collect())
            return staged_df

    warehouse = SpyWarehouse(spark).complete_from(awkward_dir)
    runs.run_pipeline(
        warehouse, *read_tables(spark, awkward_dir, "fetched_pages", "feeds")
    )
    assert (
        "url" in page_columns & action_columns
        and "fingerprint" not in page_columns | action_columns
    )
    assert actions and "unchecked" not in actions
    assert (
        warehouse.counts["refresh"]["candidates"]
        > warehouse.counts["refresh"]["checked"]
    )

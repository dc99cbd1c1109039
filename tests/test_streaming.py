"""Streaming jobs match the batch results regardless of batching and apply each micro-batch exactly once."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from homeledger.plans import landing_sql, normalizing_sql
from homeledger.plans.quarantine import INVALID_RECORDS
from homeledger.plans.refreshing import REFRESH_TABLES
from homeledger.plans.views import read_history_with_prices
from homeledger.sources.schemas import LANDING_COLUMNS
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming import crawl, loading, rechecks, rechecks_sql
from homeledger.streaming.sink import build_exactly_once_writer
from homeledger.streaming.source import read_arrivals
from tests.support.deliveries import in_deliveries
from tests.support.slow_warehouse import SlowWarehouse
from tests.support.tables import (
    assert_matches_sql,
    open_duckdb,
    write_table,
    write_tables,
)


@pytest.fixture(scope="module")
def slow(awkward_dir):
    return SlowWarehouse(awkward_dir).read_pages()


def test_each_detail_page_has_one_outcome(spark, awkward_dir, slow):
    record_columns = ", ".join(
        column if column != "url" else "p.url" for column in LANDING_COLUMNS
    )
    expected_sql = f"""
        SELECT fetch_id, coalesce(outcome, 'fetch_failed') AS outcome, {record_columns}
        FROM (SELECT fetch_id, url FROM pages WHERE kind = 'detail') p
        LEFT JOIN (SELECT fetch_id, coalesce(reason, 'record') AS outcome FROM cleaned_pages) USING (fetch_id)
        LEFT JOIN (FROM cleaned_pages WHERE reason IS NULL) USING (fetch_id)"""
    assert_matches_sql(
        crawl.stream_extract_pages(spark, awkward_dir, deliver=in_deliveries),
        slow.database,
        expected_sql,
    )


def test_frontier_emits_each_new_link_once(spark, awkward_dir, slow):
    frontier_df = crawl.stream_link_frontier(spark, awkward_dir, deliver=in_deliveries)
    expected_sql = """SELECT DISTINCT feed_id, url, platform
                  FROM sightings JOIN feeds USING (feed_id) ANTI JOIN raw_listings USING (url)"""
    assert_matches_sql(frontier_df.drop("found_in"), slow.database, expected_sql)
    sightings = set(slow.run("SELECT feed_id, url, fetch_id FROM sightings").fetchall())
    assert set(map(tuple, frontier_df.drop("platform").collect())) <= sightings


def test_landing_deduplicates_by_fingerprint_without_merging_records(
    spark, awkward_dir, tmp_path
):
    landed_df = loading.stream_land_records(
        spark, awkward_dir, str(tmp_path), in_deliveries
    )
    database = open_duckdb(awkward_dir)
    keys_sql = f"SELECT fingerprint, is_new FROM ({landing_sql.LANDED_RECORDS})"
    assert_matches_sql(landed_df.select("fingerprint", "is_new"), database, keys_sql)
    candidates_sql = f"""SELECT *, false FROM raw_listings
                   UNION SELECT {landing_sql.LANDING_COLUMNS}, true FROM ({landing_sql.VALID_RECORDS})"""
    assert set(map(tuple, landed_df.collect())) <= set(
        database.sql(candidates_sql).fetchall()
    )
    invalid_sql = f"SELECT record_id, reason FROM ({landing_sql.RECORD_VALIDATION_RESULTS}) WHERE NOT is_valid"
    quarantine_df = Warehouse(spark, str(tmp_path)).read(INVALID_RECORDS)
    assert_matches_sql(
        quarantine_df.select("record_id", "reason"), database, invalid_sql
    )


def test_streaming_normalization_matches_batch(spark, awkward_dir, tmp_path):
    inserted_df = loading.stream_normalize(
        spark, awkward_dir, str(tmp_path), in_deliveries
    )
    database = open_duckdb(awkward_dir)
    listings_sql = f"SELECT * EXCLUDE (stored_id, processed) FROM ({normalizing_sql.NORMALIZED_LISTINGS})"
    assert (
        assert_matches_sql(
            inserted_df, database, f"{listings_sql} WHERE stored_id IS NULL"
        )
        > 0
    )
    for table, sql in (
        ("counties", normalizing_sql.LOADED_COUNTIES),
        ("localities", normalizing_sql.LOADED_LOCALITIES),
        ("lookups", normalizing_sql.LOADED_LOOKUPS),
    ):
        assert Warehouse(spark, str(tmp_path)).read(table).count() == len(
            database.sql(sql)
        )


def test_rerunning_stream_over_stored_table_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        statuses_df = rechecks.stream_url_status(spark, awkward_dir, str(tmp_path))
        assert (
            assert_matches_sql(
                statuses_df, open_duckdb(awkward_dir), rechecks_sql.URL_STATUS
            )
            > 0
        )


def test_alerts_for_skewed_url_are_distributed_across_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_listings=[{"fingerprint": "f", "url": "u"}],
        listings=[
            {"listing_id": listing_id, "price": 1_000, "fingerprint": "f"}
            for listing_id in range(4_000)
        ],
        observations=[check(check_id, check_id + 1, 1, 0) for check_id in range(20)],
    )
    alerts_df = rechecks.stream_price_drop_alerts(spark, data_dir)
    rows_per_file = [
        row["count"] for row in alerts_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        sum(rows_per_file) == alerts_df.distinct().count() == 80_000
        and max(rows_per_file) < 30_000
    )


def deliver_batch(spark, tmp_path, job, *observations):
    """Write any observations to a new input file, then run the job from its checkpoint on all available data."""
    if observations:
        write_table(
            tmp_path / "inbox" / f"{observations[0][0]}.parquet",
            "observations",
            observations,
        )
    writer = job(
        read_arrivals(spark, str(tmp_path / "inbox"), "observations"),
        Warehouse(spark, str(tmp_path / "out")),
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return Warehouse(spark, str(tmp_path / "out"))


def check(check_id, price, day, hour):
    return check_id, "u", price, None, datetime(2025, 7, day, hour)


def test_late_observations_revert_committed_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_listings=[{"fingerprint": "f", "url": "u"}],
        listings=[
            {"listing_id": listing_id, "price": 100, "fingerprint": "f"}
            for listing_id in (1, 2)
        ],
        listing_history=[(1, 1, 100, "activ", date(2025, 6, 1), None)],
    )
    Warehouse(spark, str(tmp_path / "out")).start_from(data_dir, *REFRESH_TABLES)

    def history_after(*observations):
        history_df = read_history_with_prices(
            deliver_batch(spark, tmp_path, rechecks.track_history, *observations)
        )
        return [
            (row.listing_id, row.price, row.status, row.listing_price)
            for row in sorted(history_df.collect())
        ]

    assert history_after(check(1, 90, 2, 9)) == [
        (1, 100, "modificat", 90),
        (1, 90, "activ", 90),
        (2, 90, "activ", 90),
    ]
    assert history_after(check(2, None, 2, 10)) == [(1, 100, "inactiv", 100)]
    assert history_after(check(3, 0, 2, 11)) == [
        (1, 100, "activ", 100),
        (2, 100, "activ", 100),
    ]


def test_streamed_changes_are_materialized_as_plain_parquet(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_listings=[{"fingerprint": "f", "url": "u"}],
        listings=[
            {"listing_id": 1, "price": 100, "fingerprint": "f"},
            {"listing_id": 2, "price": 7},
        ],
        listing_history=[
            (1, 1, 100, "activ", date(2025, 6, 1), None),
            (2, 2, 7, "inactiv", date(2025, 6, 1), None),
        ],
    )
    Warehouse(spark, str(tmp_path / "out")).start_from(data_dir, *REFRESH_TABLES)

    # The second observation arrives late and supersedes the first.
    for check_id, price in enumerate([90, 80]):
        warehouse = deliver_batch(
            spark, tmp_path, rechecks.track_history, check(check_id, price, 2, check_id)
        )
        history_df, listings_df = map(warehouse.read, ["listing_history", "listings"])
        assert all(
            "Join" not in df._jdf.queryExecution().optimizedPlan().toString()
            for df in (history_df, listings_df)
        )
        periods_df = spark.read.parquet(*history_df.inputFiles()).select(
            "price", "status"
        )
        assert sorted(map(tuple, periods_df.collect())) == [
            (7, "inactiv"),
            (price, "activ"),
            (100, "modificat"),
        ]
        assert sorted(
            row.price
            for row in spark.read.parquet(*warehouse.folders("listings")).collect()
        ) == [7, price]


def test_long_running_stream_limits_folder_count_without_losing_rows(spark, tmp_path):
    def copy_job(stream_df, warehouse):
        return build_exactly_once_writer(
            stream_df, warehouse, "copy", lambda df: warehouse.append("copied", df)
        )

    for check_id in range(14):
        warehouse = deliver_batch(spark, tmp_path, copy_job, check(check_id, 5, 1, 0))
    assert sorted(row.check_id for row in warehouse.read("copied").collect()) == list(
        range(14)
    )
    assert len(warehouse.folders("copied")) <= 12


def test_batch_is_applied_exactly_once_across_failures(spark, tmp_path):
    def make_copy_job(fail):
        def copy_job(stream_df, warehouse):
            def process_batch(batch_df):
                warehouse.append("copied", batch_df)
                if fail:
                    raise OSError("made-up failure before the commit")

            return build_exactly_once_writer(
                stream_df, warehouse, "copy", process_batch
            )

        return copy_job

    deliver_batch(spark, tmp_path, make_copy_job(fail=False), check(1, 5, 1, 0))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        deliver_batch(spark, tmp_path, make_copy_job(fail=True), check(2, 5, 1, 0))
    assert (
        deliver_batch(spark, tmp_path, make_copy_job(fail=False)).read("copied").count()
        == 2
    )

    # Simulate a crash after the warehouse commit but before Spark records the batch in its commit log.
    for commit_file in (tmp_path / "out" / "_streams" / "copy" / "commits").glob("*1*"):
        commit_file.unlink()
    copied_df = deliver_batch(
        spark, tmp_path, make_copy_job(fail=False), check(3, 5, 1, 0)
    ).read("copied")
    assert sorted(row.check_id for row in copied_df.collect()) == [1, 2, 3]

    shutil.rmtree(tmp_path / "out" / "_streams")
    with pytest.raises(StreamingQueryException, match="behind the tables"):
        deliver_batch(spark, tmp_path, make_copy_job(fail=False))

"""Late-arriving checks correct the stored history and leave unaffected records unchanged."""

from datetime import date

import pytest

from homeledger.operators.history import with_versions
from homeledger.plans.late_checks import CORRECTED_PERIODS, apply_late_checks
from homeledger.plans.refreshing import merge_history, replay_history
from homeledger.plans.views import read_history_with_prices
from homeledger.sources.layouts import NARROWEST_RANGE_BITS, parse_range_folder
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.rechecks_sql import HISTORY_WITH_PRICES
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    write_tables,
)
from tests.test_runs import copy_filtered_tables, checked

JUNE = date(2025, 6, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a job on observations. Each listing costs 100 since June and uses its ID as URL."""

    def run_job(job, *observations, num_listings=1):
        ids = range(num_listings)
        data_dir = write_tables(
            tmp_path / f"data-{len(list(tmp_path.iterdir()))}",
            raw_listings=[{"fingerprint": str(i), "url": str(i)} for i in ids],
            listings=[
                {"listing_id": i, "price": 100, "fingerprint": str(i)} for i in ids
            ],
            listing_history=[(i, i, 100, "activ", JUNE, None) for i in ids],
            observations=observations,
        )
        job(spark, data_dir, str(tmp_path / "out"))
        return Warehouse(spark, str(tmp_path / "out"))

    return run_job


def collect_timeline(warehouse):
    periods = sorted(warehouse.read("listing_history").collect())
    return [
        (row.price, row.status, row.valid_to and row.valid_to.day) for row in periods
    ]


def collect_history_by_version(warehouse):
    return {
        (row.listing_id, row.version): row
        for row in with_versions(warehouse.read("listing_history")).collect()
    }


@pytest.mark.parametrize(("tables", "every"), [("sample_dir", 7), ("awkward_dir", 2)])
def test_late_checks_match_full_replay_and_report_corrections(
    spark, request, tmp_path, tables, every
):
    data_dir = request.getfixturevalue(tables)
    root = str(tmp_path / "out")
    on_time_filter = f"check_id % {every} > 0"
    replay_history(
        spark,
        copy_filtered_tables(data_dir, tmp_path / "early", observations=on_time_filter),
        root,
    )
    old = collect_history_by_version(Warehouse(spark, root))
    late_dir = copy_filtered_tables(
        data_dir, tmp_path / "late", observations=f"NOT {on_time_filter}"
    )
    corrections = apply_late_checks(spark, late_dir, root).collect()
    assert_matches_sql(
        read_history_with_prices(Warehouse(spark, root)),
        open_duckdb(data_dir),
        HISTORY_WITH_PRICES,
    )

    new = collect_history_by_version(Warehouse(spark, root))
    expected = []
    first_changed_version = {}
    for key in sorted(old | new):
        before, after = (
            history[key][2:6] if key in history else (None,) * 4
            for history in (old, new)
        )
        if before != after:
            change_type = (
                "added" if key not in old else "changed" if key in new else "removed"
            )
            expected.append((*key, change_type, *before, *after))
            first_changed_version.setdefault(key[0], key[1])
        if key[0] not in first_changed_version:
            assert old[key].history_id == new[key].history_id
    assert_same_rows(corrections, expected)
    assert {row.change for row in corrections} == {"added", "changed", "removed"}
    assert len({row.history_id for row in new.values()}) == len(new)

    version = Warehouse(spark, root).version
    assert (
        apply_late_checks(spark, late_dir, root).isEmpty()
        and Warehouse(spark, root).version == version
    )
    assert Warehouse(spark, root).read(CORRECTED_PERIODS).count() == len(corrections)


def test_noop_refresh_takes_precedence_over_earlier_late_check(deliver):
    deliver(replay_history, checked("0", 100, 1, 9))
    deliver(merge_history, checked("0", 100, 5, 9))
    warehouse = deliver(replay_history, checked("0", 80, 3, 9))
    assert collect_timeline(warehouse) == [
        (100, "modificat", 3),
        (80, "modificat", 5),
        (100, "activ", None),
    ]
    assert warehouse.read("listings").first().price == 100


def test_late_check_reopens_listing_closed_by_refresh(deliver):
    deliver(merge_history, checked("0", None, 2, 9, "timeout"))
    assert collect_timeline(deliver(replay_history, checked("0", 70, 4, 9))) == [
        (100, "inactiv", 2)
    ]
    warehouse = deliver(apply_late_checks, checked("0", 0, 2, 23))
    assert collect_timeline(warehouse) == [(100, "modificat", 4), (70, "activ", None)]


def test_newer_late_check_supersedes_stale_check_reused_by_refresh(deliver):
    deliver(merge_history, checked("0", 100, 1, 9), checked("unknown", 5, 9, 9))
    assert collect_timeline(deliver(apply_late_checks, checked("0", 80, 3, 9))) == [
        (100, "modificat", 3),
        (80, "activ", None),
    ]


def test_single_late_observation_rewrites_only_its_id_range(deliver):
    width = 2**NARROWEST_RANGE_BITS
    price_changes = [
        (i, *checked(str(i), 90, 5, 9)[1:]) for i in range(0, 3 * width, 2)
    ]
    before = deliver(replay_history, *price_changes, num_listings=3 * width)
    after = deliver(apply_late_checks, checked(str(width), 100, 5, 23))

    def get_rewritten_ranges(table):
        counts = after.row_counts(table)
        return [
            (parse_range_folder(folder)[1], counts[folder])
            for folder in counts.keys() - before.row_counts(table)
        ]

    assert (
        get_rewritten_ranges("listings")
        == get_rewritten_ranges("listing_history")
        == [(range(width, 2 * width), width)]
    )
    assert get_rewritten_ranges("listing_history_archive") == [
        (range(width, 2 * width), width // 2 - 1)
    ]
    assert after.read("listings").filter("price = 90").count() == len(price_changes) - 1
    assert not set(after.unused_folders()) & {
        parse_range_folder(folder)[0] for folder in after.folders("listings")
    }

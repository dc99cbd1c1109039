"""Repairs pass the audits, retain every removed or modified row, and are idempotent."""

from datetime import date

from homeledger.plans.consolidating import consolidate_homes
from homeledger.plans.quarantine import UNREPAIRED_HISTORY
from homeledger.plans.repairs import repair_history, repair_warehouse
from homeledger.reports.audits import audit_history, audit_warehouse
from homeledger.sources.schemas import get_column_names
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, write_tables


def test_repair_history_passes_audit_and_is_idempotent(spark, awkward_dir, tmp_path):
    changed_df = repair_history(spark, awkward_dir, str(tmp_path)).filter(
        "change <> 'none'"
    )
    assert audit_history(spark, str(tmp_path)).isEmpty()
    assert (
        repair_history(spark, awkward_dir, str(tmp_path))
        .filter("change <> 'none'")
        .isEmpty()
    )

    originals = (
        read_table(spark, awkward_dir, "listing_history")
        .join(changed_df, "history_id", "left_semi")
        .collect()
    )
    backup_df = (
        Warehouse(spark, str(tmp_path))
        .read(UNREPAIRED_HISTORY)
        .select(get_column_names("listing_history"))
    )
    assert originals
    assert_same_rows(backup_df.collect(), originals)


def test_repair_warehouse_restores_key_and_referential_integrity(
    spark, awkward_dir, tmp_path
):
    assert not repair_warehouse(spark, awkward_dir, str(tmp_path)).isEmpty()
    violated_rules = {
        row.rule
        for row in audit_warehouse(spark, str(tmp_path)).collect()
        if row.violations
    }
    assert violated_rules <= {"listing_without_landing_row", "listing_without_history"}
    assert repair_warehouse(spark, awkward_dir, str(tmp_path)).isEmpty()

    warehouse = Warehouse(spark, str(tmp_path))
    for table in ("localities", "listings", "listing_history", "listing_images"):
        removed_df = read_table(spark, awkward_dir, table).join(
            warehouse.read(table), get_column_names(table)[0], "left_anti"
        )
        assert_same_rows(
            warehouse.read(f"removed_{table}").select(removed_df.columns).collect(),
            removed_df.collect(),
        )


def may_date(day):
    return date(2025, 5, day)


def test_repair_history_fixes_intervals_statuses_and_prices(spark, tmp_path):
    history = [
        (1, 1, 100, "activ", may_date(1), None),
        (2, 1, 90, "modificat", may_date(5), may_date(4)),
        (3, 1, 80, "inactiv", may_date(3), may_date(9)),
        (4, 1, 70, "activ", may_date(10), None),
        (5, 2, 50, "activ", may_date(1), None),
    ]
    listings = [{"listing_id": 1, "price": 85}, {"listing_id": 2, "price": 50}]
    data_dir = write_tables(tmp_path, listings=listings, listing_history=history)
    assert sorted(repair_history(spark, data_dir).collect()) == [
        (1, 1, 100, "modificat", may_date(1), may_date(5), "repaired"),
        (2, 1, 90, "modificat", may_date(5), may_date(5), "repaired"),
        (3, 1, 85, "inactiv", may_date(5), may_date(9), "repaired"),
        (*history[3], "removed"),
        (*history[4], "none"),
    ]


def test_repair_warehouse_fixes_duplicates_and_orphans_without_rewriting_on_rerun(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        counties=[(1, "Olt")],
        localities=[(1, 1, "Sat"), (2, 1, "Sat"), (3, 9, "Nowhere")],
        raw_listings=[{"fingerprint": name, "processed": True} for name in "ab"],
        listings=[
            {"listing_id": 1, "locality_id": 1, "fingerprint": "a"},
            {"listing_id": 2, "locality_id": 2, "fingerprint": "a", "layout_id": 77},
            {"listing_id": 3, "locality_id": 3, "fingerprint": "b"},
        ],
        listing_history=[(1, 2, 5, "activ", may_date(1), None)],
        listing_images=[(1, 1, "photo", 0)],
    )
    assert sorted(
        repair_warehouse(spark, data_dir, str(tmp_path / "out")).collect()
    ) == [
        ("listing_images", "1", "orphan", None),
        ("listings", "1", "duplicate", 2),
        ("listings", "2", "cleared", None),
        ("listings", "2", "relinked", 1),
        ("listings", "3", "orphan", None),
        ("localities", "2", "duplicate", 1),
        ("localities", "3", "orphan", None),
        ("raw_listings", "b", "requeued", None),
    ]
    repair_warehouse(spark, data_dir, str(tmp_path / "out"))
    assert len(list((tmp_path / "out" / "listings").iterdir())) == 1


def test_consolidate_homes_merges_listings_of_same_home(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_listings=[
            {"fingerprint": name, "url": "one ad", "platform": name} for name in "ab"
        ],
        listings=[
            {
                "listing_id": 1,
                "fingerprint": "a",
                "price": 100,
                "published_on": may_date(1),
            },
            {
                "listing_id": 2,
                "fingerprint": "b",
                "price": 90,
                "published_on": may_date(3),
                "area_m2": 50,
            },
        ],
        listing_history=[
            (1, 1, 110, "modificat", may_date(1), may_date(5)),
            (2, 2, 90, "inactiv", may_date(3), may_date(8)),
            (3, 1, 100, "activ", may_date(20), None),
        ],
    )
    [home] = consolidate_homes(spark, data_dir).collect()
    assert (
        home.listings,
        home.live_listings,
        home.platforms,
        home.main_listing_id,
    ) == (2, 1, ["a", "b"], 1)
    assert (home.price, home.area_m2, home.first_published_on, home.days_on_offer) == (
        100,
        50,
        may_date(1),
        7,
    )

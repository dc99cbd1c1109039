"""ID range partitioning and fingerprint bucketing affect only the physical layout of rows."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from homeledger.plans.refreshing import merge_history
from homeledger.plans.refreshing_sql import RECHECK_CANDIDATES
from homeledger.plans.runs import bucketed_load
from homeledger.sources.layouts import id_range, ranges_of, parse_range_folder
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.sink import MAX_FOLDERS, compact_batches
from tests.support.slow_warehouse import SlowWarehouse
from tests.support.tables import assert_matches_sql

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("highest_id", [0, 10**11])
def test_ids_are_written_to_and_read_from_their_range_partition(
    spark, tmp_path, highest_id
):
    ids = [
        -(2**63),
        2**63 - 1,
        *[
            2**bits + offset
            for bits in (0, 12, 19, 20, 36, 37, 62)
            for offset in (-1, 0)
        ],
    ]
    df = spark.range(1).select(F.explode(F.lit(ids)).alias("listing_id"))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.marks["last_ids"] = {"listing_id": highest_id}
    assert warehouse.publish("listings", df).count() == len(ids)
    for folder, count in warehouse.row_counts("listings").items():
        stored_ids = pq.read_table(folder)["listing_id"].to_pylist()
        assert len(stored_ids) == count and all(
            max(listing_id, 0) in parse_range_folder(folder)[1]
            for listing_id in stored_ids
        )
    for listing_id in ids[:2] + ids[-8:]:
        pruned = warehouse.excerpt(
            "listings", ranges_of(df.filter(F.col("listing_id") == listing_id))
        )
        assert len(pruned.folders) == 1 and (listing_id,) in pruned.rows.collect()


@pytest.mark.parametrize(("highest_id", "most"), [(0, 2_000), (10**11, 128)])
def test_range_partitions_are_bounded_in_number_and_balanced(spark, highest_id, most):
    sizes = Counter(
        spark.range(0, 10**11, 10**7).select(*id_range("id", highest_id)).collect()
    )
    assert len(sizes) <= most and max(sizes.values()) < sizes.total() / 64


def test_streaming_sink_compacts_each_range_separately(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.transaction():
        warehouse.append("listings", spark.range(0, 100_000, 1_000).toDF("listing_id"))
        untouched = [
            folder
            for folder in warehouse.folders("listings")
            if 0 not in parse_range_folder(folder)[1]
        ]
        for i in range(MAX_FOLDERS):
            warehouse.append("listings", spark.range(i + 1, i + 2).toDF("listing_id"))
            compact_batches(warehouse, "listings")
    compacted = set(warehouse.folders("listings")) - set(untouched)
    assert (
        len(untouched) == 24
        and len(compacted) < MAX_FOLDERS
        and all(0 in parse_range_folder(folder)[1] for folder in compacted)
    )
    assert (
        warehouse.read("listings").count()
        == sum(warehouse.row_counts("listings").values())
        == 100 + MAX_FOLDERS
    )


@pytest.fixture(scope="module")
def bucketed(spark, awkward_dir, tmp_path_factory):
    """The result of a bucketed load, and its warehouse after a refresh has rewritten the listings."""
    root = str(tmp_path_factory.mktemp("bucketed") / "it's here, too")
    result_df = bucketed_load(spark, awkward_dir, root)
    merge_history(spark, awkward_dir, root)
    return result_df, Warehouse(spark, root)


def test_bucketed_load_matches_unbucketed_reference(spark, awkward_dir, bucketed):
    reference = SlowWarehouse(awkward_dir)
    reference.land("FROM given_scraped_listings")
    reference.normalize()
    expected = f"""SELECT g.listing_id AS stored_id, l.fingerprint, url, platform, c.price FROM ({RECHECK_CANDIDATES}) c
                   JOIN listings l USING (listing_id) LEFT JOIN given_listings g USING (listing_id)"""
    assert assert_matches_sql(bucketed[0], reference.database, expected) > 0
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def count_unshuffled_scans(df):
    """Count the bucketed scans that feed a sort-merge join on fingerprint with no exchange in between."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    path, count = [], 0
    for indent, node in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(.+)$", plan, re.MULTILINE
    ):
        path = [entry for entry in path if entry[0] < len(indent)] + [
            (len(indent), node)
        ]
        if node.startswith("FileScan") and "Bucketed: true" in node:
            join_or_exchange = next(
                name
                for _, name in reversed(path)
                if re.match(r"\w*(Exchange|Join)", name)
            )
            count += bool(re.match(r"SortMergeJoin \[fingerprint", join_or_exchange))
    return count

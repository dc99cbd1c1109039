"""Tests for table store transactions, appends and scratch directories."""

import shutil

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from homeledger.plans.export import export_listings
from homeledger.plans.normalizing import mark_processed
from homeledger.sources import scratch
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.sink import MAX_FOLDERS, newest, upsert_rows
from tests.support.tables import assert_same_rows, write_tables


def pairs(spark, value, *keys):
    return spark.range(1).select(
        F.explode(F.lit(list(keys))).alias("key"), F.lit(value).alias("value")
    )


def read_sorted_rows(spark, root, table):
    return sorted(map(tuple, TableStore(spark, str(root)).read(table).collect()))


def test_writes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("one", pairs(spark, "old", 1))
    with store.transaction():
        assert store.append("one", pairs(spark, "new", 2, 3)).count == 2
        assert store.read("one").count() == 3
        assert read_sorted_rows(spark, tmp_path, "one") == [(1, "old")]
    assert read_sorted_rows(spark, tmp_path, "one") == [
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("one", pairs(spark, "old", 1))
    with pytest.raises(Exception, match="made-up failure"), store.transaction():
        store.replace("one", pairs(spark, "new", 1))
        store.replace(
            "two",
            spark.range(1).select(
                F.raise_error("made-up failure").cast("int").alias("key")
            ),
        )
    assert store.tables == TableStore(spark, str(tmp_path)).tables == ["one"]
    assert read_sorted_rows(spark, tmp_path, "one") == [(1, "old")]
    assert [folder.split("/")[-2] for folder in store.unused_folders()] == [
        "one",
        "two",
    ]


def test_write_requires_transaction(spark, tmp_path):
    with pytest.raises(RuntimeError, match="transaction"):
        TableStore(spark, str(tmp_path)).replace("one", pairs(spark, "new", 1))


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.publish("one", pairs(spark, "first", 1))
    with pytest.raises(FileExistsError):
        second_writer.publish("one", pairs(spark, "second", 1))
    assert read_sorted_rows(spark, tmp_path, "one") == [(1, "first")]


def test_append_does_not_rewrite_existing_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        for key in range(15):
            store.append("one", pairs(spark, "kept", key))
    assert len(store.folders("one")) == 15 and not store.unused_folders()


def test_repeated_upserts_keep_folder_count_bounded(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    store = TableStore(spark, str(tmp_path))
    store.declare({"sums": "key int, value bigint, version bigint"})
    for batch_id in range(20):
        with store.transaction():
            upsert_rows(
                store, "sums", pairs(spark, 1, batch_id % 3), ["key"], sum_by_key
            )

    reopened = TableStore(spark, store.root)
    for folder in reopened.unused_folders():
        shutil.rmtree(folder)
    assert reopened.version == 21 and len(reopened.folders("sums")) <= MAX_FOLDERS
    assert_same_rows(
        newest(reopened.read("sums"), ["key"]).drop("version").collect(),
        [(0, 7), (1, 7), (2, 6)],
    )


def test_opening_warehouse_with_unapplied_revisions_raises(spark, tmp_path):
    TableStore(spark, str(tmp_path)).publish(
        "listings_revisions", pairs(spark, "newer", 1)
    )
    with pytest.raises(RuntimeError, match="unapplied revisions"):
        Warehouse(spark, str(tmp_path))


def test_store_is_relocatable(spark, tmp_path):
    TableStore(spark, str(tmp_path / "here")).publish("one", pairs(spark, "kept", 1))
    (tmp_path / "here").rename(tmp_path / "over there")
    assert read_sorted_rows(spark, tmp_path / "over there", "one") == [(1, "kept")]


def test_job_reads_upstream_output_without_modifying_it(spark, awkward_dir, tmp_path):
    upstream_dir = str(tmp_path / "first")
    mark_processed(spark, awkward_dir, upstream_dir)
    upstream_rows = read_table(spark, upstream_dir, "raw_listings").collect()
    downstream = Warehouse(spark, str(tmp_path / "second")).complete_from(upstream_dir)
    assert_same_rows(downstream.read("raw_listings").collect(), upstream_rows)
    downstream.publish("raw_listings", downstream.read("raw_listings").limit(0))
    assert_same_rows(
        read_table(spark, upstream_dir, "raw_listings").collect(), upstream_rows
    )


def test_export_partitions_by_county_and_overwrites_previous_export(
    spark, small_dir, tmp_path
):
    names = [
        "Olt",
        "Kovászna",
        "Mureș",
        "Mureş",
        "x" * 81,
        "x" * 82,
        "a/b",
        "",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    data_dir = write_tables(
        tmp_path / "data",
        counties=enumerate(names),
        localities=[(i, i, "Sat") for i in range(len(names))],
        listings=[{"listing_id": i, "locality_id": i} for i in range(len(names) + 1)],
    )
    export_listings(spark, small_dir, str(tmp_path / "out"))
    export_df = export_listings(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        export_df.select("listing_id", "county").collect(), enumerate([*names, None])
    )

    export_dir = tmp_path / "out" / "listing_export"
    assert (
        ds.dataset(export_dir).count_rows()
        == len(list(export_dir.glob("county=*")))
        == len(names) + 1
    )
    assert (export_dir / "county=Olt").is_dir()


def test_staged_tables_use_checkpoint_dir_and_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path / "shared")}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *default: overrides.get(name) or original_get(name, *default),
    )
    store = TableStore(spark, str(tmp_path / "store"))
    with store.transaction():
        store.stage(pairs(spark, "staged", 1))
        assert list((tmp_path / "shared").rglob("*.parquet"))
    assert not list((tmp_path / "shared").rglob("*.parquet"))


def test_cluster_does_not_fall_back_to_local_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(spark, "output")

"""Tests that catalog tables expose the last committed load to SQL queries."""

import pytest

from homeledger.cli import main
from homeledger.plans.catalog import register_catalog_tables
from homeledger.plans.normalizing import normalize
from homeledger.plans.recovery import InjectedFailure, FaultInjectingWarehouse
from homeledger.sources.catalog import publish_tables, register_tables
from homeledger.sources.schemas import (
    WAREHOUSE_SCHEMAS,
    get_column_names,
    get_column_types,
)
from homeledger.sources.tables import read_table
from homeledger.sources.warehouse import Warehouse
from tests.support.slow_warehouse import SlowWarehouse
from tests.support.tables import assert_same_rows, write_tables


def test_catalog_tables_reflect_each_committed_snapshot(spark, awkward_dir, tmp_path):
    def profile_columns(snapshot, condition="true"):
        for table in WAREHOUSE_SCHEMAS:
            for position, (column, dtype) in enumerate(
                zip(get_column_names(table), get_column_types(table)), 1
            ):
                value_expr = (
                    f"nullif({column}, false)" if dtype == "boolean" else column
                )
                [counts] = reference.run(
                    f"SELECT count(*), count({value_expr}) FROM {table} WHERE {condition}"
                ).fetchall()
                yield snapshot, table, column, position, dtype, *counts

    reference = SlowWarehouse(awkward_dir)
    expected = [*profile_columns("empty", "false"), *profile_columns("stored")]
    reference.normalize()
    actual_df = register_catalog_tables(spark, awkward_dir, str(tmp_path))
    assert_same_rows(actual_df.collect(), [*expected, *profile_columns("normalized")])
    assert spark.sql(
        "SELECT count(*) = count(DISTINCT listing_id) FROM listings"
    ).first()[0]
    with pytest.raises(FileExistsError):
        register_catalog_tables(spark, awkward_dir, str(tmp_path))


def test_register_tables_is_read_only_and_ignores_uncommitted_load(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(InjectedFailure):
        normalize(
            FaultInjectingWarehouse(spark, str(tmp_path)).complete_from(awkward_dir)
        )
    files_before = set(tmp_path.rglob("*"))
    assert any("listings" in file.parts for file in files_before)
    for table, view_name in zip(
        WAREHOUSE_SCHEMAS,
        register_tables(spark, str(tmp_path), prefix="stopped_"),
        strict=True,
    ):
        assert_same_rows(
            spark.sql(f"SELECT * FROM {view_name}").collect(),
            read_table(spark, awkward_dir, table).collect(),
        )
    assert set(tmp_path.rglob("*")) == files_before

    [plan] = spark.sql(
        "EXPLAIN SELECT price FROM stopped_listings WHERE price > 5"
    ).first()
    assert "GreaterThan(price,5)" in plan and "ReadSchema: struct<price:bigint>" in plan


def test_published_tables_are_visible_across_sessions_and_update_on_republish(
    spark, awkward_dir, tmp_path
):
    def assert_published(expected_tables):
        for table, expected_df in expected_tables.items():
            actual_df = reader_session.sql(f"SELECT * FROM homes.{table}")
            assert actual_df.dtypes == expected_df.dtypes
            assert_same_rows(actual_df.collect(), expected_df.collect())

    warehouse = Warehouse(spark, str(tmp_path / "it's here")).complete_from(awkward_dir)
    reader_session = spark.newSession()
    spark.sql(f"CREATE DATABASE homes LOCATION '{tmp_path / 'database'}'")
    initial_tables = {table: warehouse.read(table) for table in WAREHOUSE_SCHEMAS}
    publish_tables(spark, warehouse.root, "homes")
    normalize(warehouse)
    assert_published(initial_tables)

    files_before = set(tmp_path.rglob("*"))
    for _ in range(2):
        main(["publish", warehouse.root, "homes"])
    assert_published({table: warehouse.read(table) for table in WAREHOUSE_SCHEMAS})
    assert set(tmp_path.rglob("*")) == files_before


def test_registers_plain_parquet_directory_in_place(spark, tmp_path):
    data_dir = write_tables(tmp_path, counties=[(1, "Olt")])
    files_before = set(tmp_path.rglob("*"))
    register_tables(spark, data_dir)
    assert (
        spark.sql("SELECT county FROM counties").first().county == "Olt"
        and set(tmp_path.rglob("*")) == files_before
    )


def test_cli_runs_sql_query(spark, tmp_path):
    query = "SELECT count(*) AS homes FROM listings JOIN localities USING (locality_id)"
    main(
        ["sql", str(tmp_path / "new"), query, "--result-dir", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().homes == 0

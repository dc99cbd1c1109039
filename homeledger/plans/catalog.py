"""Register warehouse tables in the SQL catalog and profile their columns."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.plans.normalizing import normalize
from homeledger.session import run_concurrently
from homeledger.sources.catalog import register_tables
from homeledger.sources.schemas import WAREHOUSE_SCHEMAS
from homeledger.sources.tables import read_tables
from homeledger.sources.warehouse import Warehouse


def describe_columns(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Profile each column of the catalog tables: position, type, row count and non-null count (true count if boolean)."""

    def describe_table(table: str) -> DataFrame:
        df = spark.table(table)
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                (F.count_if(name) if data_type == "boolean" else F.count(name)).alias(
                    "filled"
                ),
            )
            for position, (name, data_type) in enumerate(df.dtypes, 1)
        ]
        table_stats = df.agg(F.array(*column_stats).alias("columns"))
        return table_stats.select(F.lit(table).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.union, map(describe_table, tables))


def register_catalog_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a new warehouse in the catalog, load and normalise it, and profile its tables after each step.

    ``moment`` is 'empty' initially, 'stored' after the tables in ``data_dir`` are loaded, and 'normalized'
    at the end. The tables remain registered in the session. ``output_dir`` must not contain any tables yet.
    """
    warehouse = Warehouse(spark, output_dir)
    if warehouse.tables:
        raise FileExistsError(
            f"{warehouse.root} holds tables already; register_tables makes those readable"
        )

    def register_and_describe(step: str) -> DataFrame:
        register_tables(spark, warehouse.root)
        version = Warehouse(spark, warehouse.root).version
        table_names = register_tables(spark, warehouse.root)
        if Warehouse(spark, warehouse.root).version != version:
            raise RuntimeError(
                f"{warehouse.root} changed while it was registered a second time"
            )
        return describe_columns(spark, table_names).select(
            F.lit(step).alias("moment"), "*"
        )

    empty_profile = register_and_describe("empty")
    warehouse = Warehouse(spark, warehouse.root)
    with warehouse.transaction():
        input_tables = zip(
            WAREHOUSE_SCHEMAS, read_tables(spark, data_dir, *WAREHOUSE_SCHEMAS)
        )
        run_concurrently(
            spark,
            *[partial(warehouse.take_over, table, df) for table, df in input_tables],
        )
    stored_profile = register_and_describe("stored")
    normalize(warehouse)
    return empty_profile.union(stored_profile).union(
        register_and_describe("normalized")
    )

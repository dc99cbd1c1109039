"""Helpers for reading tables by name from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.sources.files import SharedPath
from homeledger.sources.schemas import SCHEMAS
from homeledger.sources.warehouse import Warehouse


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read each ``<data_dir>/<table>.parquet`` with its declared schema.

    ``data_dir`` may also be a warehouse root, so reports can run on input files or job output.
    """
    warehouse = Warehouse(spark, data_dir)
    return [
        (
            warehouse.read(table)
            if table in warehouse.tables
            else spark.read.schema(SCHEMAS[table]).parquet(
                f"{data_dir}/{table}.parquet"
            )
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def table_locations(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    """Return the file or folder paths of an input table."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.folders(table)
        if table in warehouse.tables
        else [f"{data_dir}/{table}.parquet"]
    )


def find_input_file(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return ``<data_dir>/<table>.parquet`` if it exists, otherwise None."""
    path = f"{data_dir}/{table}.parquet"
    return path if SharedPath(spark, path).exists() else None

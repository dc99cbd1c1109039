"""Register warehouse tables in the Spark catalog so they can be queried by name in SQL.

Each table is a view over exactly the files in the latest commit, including archives. No data is copied, and
superseded or uncommitted rows are never visible. Later loads appear once the tables are registered again;
registration is idempotent between loads.
"""

import hashlib

from pyspark.sql import SparkSession

from homeledger.sources.files import SharedPath, quote_sql_string
from homeledger.sources.schemas import WAREHOUSE_SCHEMAS, get_column_names
from homeledger.sources.tables import find_input_file, read_tables
from homeledger.sources.warehouse import Warehouse


def register_tables(spark: SparkSession, location: str, prefix: str = "") -> list[str]:
    """Register the seven tables at ``location`` as temp views, creating missing tables, and return the view names.

    All views read the same commit and preserve filter pushdown and bucketing. Use a ``prefix`` to query several
    warehouses in one session.
    """
    _open_completed_warehouse(spark, location)
    for table, df in zip(
        WAREHOUSE_SCHEMAS, read_tables(spark, location, *WAREHOUSE_SCHEMAS)
    ):
        df.select(get_column_names(table)).createOrReplaceTempView(prefix + table)
    return [prefix + table for table in WAREHOUSE_SCHEMAS]


def publish_tables(spark: SparkSession, location: str, database: str) -> list[str]:
    """Like ``register_tables``, but create permanent views in ``database``, shared by all sessions of the catalog.

    Written folders become partitions of external tables, which a metastore persists along with the views. Each view
    is replaced atomically, so readers always see that table as of a single commit.
    """
    warehouse = _open_completed_warehouse(spark, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in WAREHOUSE_SCHEMAS:
        selects = [
            f"SELECT {', '.join(get_column_names(table))} FROM {source}"
            for source in _register_table(warehouse, table, database)
        ]
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{table} AS {' UNION ALL '.join(selects)}"
        )
    return [f"{database}.{table}" for table in WAREHOUSE_SCHEMAS]


def _open_completed_warehouse(spark: SparkSession, location: str) -> Warehouse:
    warehouse = Warehouse(spark, location)
    tables_without_input = [
        table
        for table in WAREHOUSE_SCHEMAS
        if not find_input_file(spark, location, table)
    ]
    warehouse.declare(
        {table: WAREHOUSE_SCHEMAS[table] for table in tables_without_input}
    )
    return warehouse


def _register_table(warehouse: Warehouse, table: str, database: str) -> list[str]:
    """Register the table's committed files in the catalog and return the FROM clause fragments that read them."""
    spark = warehouse.spark
    parts = warehouse.parts(table)

    def create_external_table(folder: str, partition_clause: str = "") -> str:
        uri = SharedPath(spark, folder).uri()
        name = f"{database}.{table}_files_{_hash_uri(uri)}"
        definition = f"({WAREHOUSE_SCHEMAS[table]}) USING parquet {partition_clause} LOCATION {quote_sql_string(uri)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
        return name

    written_folders = {
        folder for part in parts for folder in warehouse.row_counts(part)
    }
    folders = [folder for part in parts for folder in warehouse.folders(part)] or [
        f"{warehouse.root}/{table}.parquet"
    ]
    sources = [
        create_external_table(folder)
        for folder in folders
        if folder not in written_folders
    ]
    if written_folders:
        name = create_external_table(
            f"{warehouse.root}/{table}", "PARTITIONED BY (folder string)"
        )
        uris = [SharedPath(spark, folder).uri() for folder in sorted(written_folders)]
        keys = [quote_sql_string(_hash_uri(uri)) for uri in uris]
        partitions = [
            f"PARTITION (folder = {key}) LOCATION {quote_sql_string(uri)}"
            for key, uri in zip(keys, uris)
        ]
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
        sources.append(f"{name} WHERE folder IN ({', '.join(keys)})")
    return sources


def _hash_uri(uri: str) -> str:
    return hashlib.sha256(uri.encode()).hexdigest()[:16]

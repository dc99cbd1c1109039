"""Streaming file sources that read from a landing folder or from the files of a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homeledger.sources.files import SharedPath
from homeledger.sources.schemas import SCHEMAS
from homeledger.sources.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]
# Feeds a table from a data folder to a job and returns the updated warehouse.
Delivery = Callable[[Warehouse, str, str, StreamJob], Warehouse]

BATCH_BYTES_PER_CORE = 512 * 2**20


def read_arrivals(
    spark: SparkSession, path: str, table: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the table's declared schema.

    ``max_bytes`` limits the micro-batch size so that a backlog is processed incrementally.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(path)


def drain_table(
    warehouse: Warehouse, data_dir: str, table: str, job: StreamJob
) -> Warehouse:
    """Run a streaming ``job`` over the unprocessed files of ``<data_dir>/<table>.parquet``, then stop."""
    spark = warehouse.spark
    table_path = f"{data_dir}/{table}.parquet"
    if not SharedPath(spark, table_path).exists():
        raise FileNotFoundError(table_path)
    # Spark can stream a single file only if its path is a glob pattern.
    glob_pattern = f"{data_dir}/{{{table}}}.parquet"
    stream_df = read_arrivals(
        spark,
        glob_pattern,
        table,
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    job(stream_df, warehouse).trigger(availableNow=True).start().awaitTermination()
    return Warehouse(spark, warehouse.root)

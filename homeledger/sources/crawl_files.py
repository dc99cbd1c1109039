"""Identify a crawl's Parquet files by path, size and modification time for incremental ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.sources.files import escape_glob
from homeledger.sources.schemas import SCHEMAS


def _file_id(parser_settings: str) -> Column:
    metadata_columns = [F.col(f"_metadata.file_{name}") for name in ("path", "size")]
    modified_at = F.unix_micros("_metadata.file_modification_time")
    return F.md5(
        F.concat_ws("\n", F.lit(parser_settings), *metadata_columns, modified_at)
    ).alias("file_id")


def list_crawl_files(
    spark: SparkSession, locations: Sequence[str], parser_settings: str
) -> DataFrame:
    """List ``locations`` recursively and return one row per file, without opening any files.

    A file's ``file_id`` changes when the file is rewritten or ``parser_settings`` changes.
    """
    files = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return files.select(
        _file_id(parser_settings), "path", "length", "modificationTime"
    ).toDF("file_id", "path", "file_bytes", "modified_at")


def read_crawl_files(files: DataFrame, parser_settings: str) -> DataFrame:
    """Read the fetched pages from the given files and tag each row with its ``file_id``.

    Only the paths are collected to the driver, which needs them anyway to plan the scan.
    """
    paths = [escape_glob(path) for (path,) in files.select("path").collect()]
    return (
        files.sparkSession.read.schema(SCHEMAS["fetched_pages"])
        .parquet(*paths)
        .select("*", _file_id(parser_settings))
    )

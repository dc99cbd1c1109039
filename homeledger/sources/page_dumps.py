"""Read crawler dumps: JSON Lines files with one fetched page per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.sources.schemas import SCHEMAS

REQUIRED_COLUMNS = ("fetch_id", "kind", "url", "fetched_at")

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "maxStringLen": str(2**31 - 1),
}


def read_page_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read a dump using the fetched_pages schema, returning one row per line."""
    return read_fetch_jsonl(spark, dump_dir, SCHEMAS["fetched_pages"])


def read_fetch_jsonl(spark: SparkSession, dump_dir: str, schema: str) -> DataFrame:
    """Parse JSON Lines fetch records using ``schema``, returning one row per line.

    Lines that fail to parse or lack a required value get a rejection ``reason``, with the raw text
    in ``line`` and the source path in ``file``.
    """
    page = F.from_json("value", f"{schema}, _corrupt string", _JSON_OPTIONS)
    lines = spark.read.text(dump_dir).select(
        "value", F.col("_metadata.file_path").alias("file"), page.alias("page")
    )
    is_incomplete = F.greatest(
        *[F.col(f"page.{column}").isNull() for column in REQUIRED_COLUMNS]
    )
    reason = F.when(F.col("page._corrupt").isNotNull(), "malformed").when(
        is_incomplete, "incomplete"
    )
    return lines.select(
        *[f"page.{column}" for column in StructType.fromDDL(schema).names],
        reason.alias("reason"),
        "file",
        F.when(reason.isNotNull(), F.col("value")).alias("line"),
    )

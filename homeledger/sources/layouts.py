"""Physical layouts for Parquet tables: range partitioning by id, bucketing by key, or both.

Range partitioning lets an update rewrite only the affected partitions. Spark's native bucketing lets a join on the
bucket key read the table without a shuffle. The files remain plain Parquet that any tool can read.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger.sources.files import SharedPath, escape_glob, quote_sql_string

ID_RANGE = "id_range"
# A table has up to 2**7 ranges of at least 2**12 ids. The range width doubles whenever the highest id doubles.
NARROWEST_RANGE_BITS, RANGE_COUNT_BITS = 12, 7
MAX_RANGES = 64 * 2**RANGE_COUNT_BITS

# Much of the data is hex strings, which Spark's default codec cannot compress.
COMPRESSION = "zstd"

_RANGE_FOLDER = re.compile(f"/{ID_RANGE}=([0-9]+)-([0-9]+)$")


def id_range(id_column: str, highest_id: int = 0) -> tuple[Column, Column]:
    """Return the inclusive bounds of the range containing each id. Negative ids map to the lowest range.

    Above ``highest_id``, ranges widen as ids grow, which bounds the partition count however many ids a write adds.
    """
    ids = F.greatest(F.col(id_column).cast("bigint"), F.lit(0))
    bits = F.greatest(
        F.length(F.bin(ids)) - RANGE_COUNT_BITS, F.lit(_width_bits(highest_id))
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
    return ids.bitwiseOR(mask) - mask, ids.bitwiseOR(mask)


def ranges_of(rows: DataFrame, id_column: str = "listing_id") -> set[int]:
    """Collect the lower bounds of the narrowest ranges containing these rows (at most ``MAX_RANGES`` values)."""
    return set(rows.agg(F.collect_set(id_range(id_column)[0])).first()[0])


def parse_range_folder(folder: str) -> tuple[str, range | None]:
    """Split ``folder`` into the write's base path and its id range, which is None if it isn't range-partitioned."""
    match = _RANGE_FOLDER.search(folder)
    return (
        (folder[: match.start()], range(int(match[1]), int(match[2]) + 1))
        if match
        else (folder, None)
    )


def _width_bits(highest_id: int) -> int:
    return max(highest_id.bit_length() - RANGE_COUNT_BITS, NARROWEST_RANGE_BITS)


class Layout(NamedTuple):
    """A table's range partition column and bucket key, both optional."""

    ranged_by: str | None = None
    bucketed_by: str | None = None
    buckets: int = 0
    highest_id: int = 0

    def write(self, rows: DataFrame, folder: str) -> dict[str, int]:
        """Write ``rows`` to a new ``folder`` and return row counts keyed by partition path suffix."""
        spark = rows.sparkSession
        observation = Observation()
        # The histogram has a bin for every possible range, so its counts are exact.
        first_id = (
            id_range(self.ranged_by, self.highest_id)[0]
            if self.ranged_by
            else F.lit(None).cast("bigint")
        )
        histogram = F.to_json(F.histogram_numeric(first_id, F.lit(MAX_RANGES))).alias(
            "ranges"
        )
        writer = (
            self._gathered(rows)
            .observe(observation, F.count("*").alias("rows"), histogram)
            .write.format("parquet")
        )
        writer = writer.option("compression", COMPRESSION)
        if self.ranged_by:
            writer = writer.partitionBy(ID_RANGE)
        if self.bucketed_by:
            with _temporary_table(spark) as name:
                writer.bucketBy(self.buckets, self.bucketed_by).saveAsTable(
                    name, path=SharedPath(spark, folder).uri()
                )
        else:
            writer.save(folder)
        metrics = observation.get
        bins = json.loads(metrics["ranges"] or "[]")
        return {
            self._range_folder(int(entry["x"])): int(entry["y"]) for entry in bins
        } or {"": metrics["rows"]}

    def read_buckets(
        self, spark: SparkSession, schema: str, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read bucketed folders under ``root`` as one table. Spark only gets bucket metadata from its catalog."""
        pattern = (
            f"{escape_glob(SharedPath(spark, root).uri())}/{{{','.join(folders)}}}"
        )
        with _temporary_table(spark) as name:
            bucket_clause = (
                f"CLUSTERED BY ({self.bucketed_by}) INTO {self.buckets} BUCKETS"
            )
            spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION {quote_sql_string(pattern)}"
            )
            return spark.table(name)

    def _range_folder(self, first_id: int) -> str:
        return f"/{ID_RANGE}={first_id}-{first_id + 2 ** _width_bits(max(first_id, self.highest_id)) - 1}"

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance to colocate the rows of each output file. Skewed ranges or buckets are still split across tasks."""
        shuffle_keys = (
            {ID_RANGE: F.concat_ws("-", *id_range(self.ranged_by, self.highest_id))}
            if self.ranged_by
            else {}
        )
        if self.bucketed_by:
            shuffle_keys["_bucket"] = F.pmod(
                F.hash(self.bucketed_by), F.lit(self.buckets)
            )
        return (
            rows.withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
            .drop("_bucket")
            if shuffle_keys
            else rows
        )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
    name = f"homeledger_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

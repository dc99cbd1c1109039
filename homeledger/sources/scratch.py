"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they survive the loss of an
executor, later reads are pruned to the columns they need, and Spark knows their true size when it
decides whether a join may broadcast them.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from homeledger.session import is_local
from homeledger.sources.files import SharedPath


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="homeledger-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/homeledger/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A private folder for intermediate tables, deleted by ``clear`` or on application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        SharedPath(self._spark, self._folder).remove_at_exit()
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        SharedPath(self._spark, self._folder).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a result that stays readable until the application exits."""
    return ScratchSpace(df.sparkSession).keep(df)

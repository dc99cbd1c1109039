"""Helpers for running Python in Spark tasks: size-bounded batches, per-worker resources and shared file I/O."""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeledger.sources.files import SharedPath

SLICE_BYTES = 2 * 2**20
MAX_VOCABULARY_BYTES = 64 * 2**20

Columns = Mapping[str, Any]


def split_by_size(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges whose total size, excluding the last item, is below ``limit``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the size of the strings or lists in ``column`` to bound memory usage."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, stop in split_by_size(
            length_func(batch[column]).fill_null(0).to_numpy()
        ):
            yield batch.slice(start, stop - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame, column: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice produced by ``slice_batches``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, column)), schema
    )


def filter_slices(
    df: DataFrame, column: str, predicate: Callable[[pa.RecordBatch], pa.BooleanArray]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to each slice produced by ``slice_batches``, preserving all columns."""
    column_names = df.columns
    # mapInArrow resolves columns by name, which fails for duplicate names and names containing a dot.
    positional_names = [f"column_{i}" for i in range(len(column_names))]

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, positional_names[column_names.index(column)]
        ):
            yield batch.filter(predicate(batch.rename_columns(column_names)))
            pa.default_memory_pool().release_unused()

    renamed = df.toDF(*positional_names)
    return renamed.mapInArrow(filter_partition, renamed.schema).toDF(*column_names)


def repartition_by_file(files: DataFrame, column: str) -> DataFrame:
    """Repartition a materialized file list to about one file per task, as each row is tiny but costly to process."""
    return files.repartitionByRange(max(files.count(), 1), column)


class WorkerResource:
    """A resource that each Python worker builds once from a vocabulary file and reuses across tasks.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    def __init__(
        self, spark: SparkSession, vocabulary_file: str, build: Callable[[bytes], Any]
    ):
        if os.path.getsize(vocabulary_file) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{vocabulary_file} is too large to send to every executor"
            )
        self._shared = spark.sparkContext.broadcast(
            {"vocabulary": Path(vocabulary_file).read_bytes()}
        )
        self._build = build

    def get(self) -> Any:
        cache = self._shared.value
        if "tool" not in cache:
            cache["tool"] = self._build(cache["vocabulary"])
        return cache["tool"]


def create_output_folder(spark: SparkSession, location: str) -> str:
    """Create a folder for task output and return its absolute URI. If the folder exists, it must be empty."""
    folder = SharedPath(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder.uri()} is not empty")
    folder.make_folder()
    return folder.uri()


def open_file(location: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites the output of the previous attempt.

    A failed attempt deletes its temporary file. Only a crashed process leaves one behind, under a name readers skip.
    """
    fs, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def remove_file(location: str) -> None:
    """Delete an intermediate file created by the task."""
    fs, path = _resolve_filesystem(location)
    fs.delete_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style location (optional scheme, no percent-encoding)."""
    if location.startswith("/"):
        return FileSystem.from_uri(location)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe=":/@"))

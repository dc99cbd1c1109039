"""Read a crawl saved as one HTML file per page::

    <folder>/manifest/      JSON Lines, one record per fetch
    <folder>/pages/         HTML files, optionally in subfolders

Manifest records use the fetched_pages schema, with ``file_name`` (relative to ``pages``) and ``charset`` instead
of ``html``. Following Spark's convention, files whose names start with a dot or an underscore are ignored.
"""

import codecs
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property, reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.operators.skew import (
    broadcast_if_small,
    is_small,
    get_hash_bucket_count,
)
from homeledger.sources.files import SharedPath, input_files, escape_glob
from homeledger.sources.page_dumps import read_fetch_jsonl
from homeledger.sources.scratch import materialize

MANIFEST_SCHEMA = """
    fetch_id bigint, feed_id bigint, kind string, url string, final_url string, fetch_error string,
    fetched_at timestamp_ntz, file_name string, charset string"""

# Each file is held in task memory as one value. Larger files aren't plausible web pages and are reported, not read.
MAX_PAGE_BYTES = 128 * 2**20
FILES_PER_TASK, PORTION_BYTES = 2_000, 8 * 2**20

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers scan this many bytes for a charset declaration.
_DECLARATION_BYTES = 1024
_DECLARATION = re.compile(
    rb"""<!--.*?-->|<meta\s[^>]*?charset\s*=\s*["']?([\w:.-]+)""",
    re.IGNORECASE | re.DOTALL,
)
_SCHEME_AND_HOST = "^[^:/]+:(//[^/]*)?"
_TASK_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "s3n:", "gs:")


class SavedCrawl(ABC):
    """Base reader for a saved crawl. Both implementations return the same rows; ``open_saved_crawl`` selects one."""

    def __init__(
        self, spark: SparkSession, folder: str, max_page_bytes: int = MAX_PAGE_BYTES
    ):
        self.folder = SharedPath(spark, folder).uri()
        self._spark = spark
        self._max_page_bytes = max_page_bytes
        self._pages = f"{self.folder}/pages"

    def manifest(self) -> DataFrame:
        """Read the manifest with ``read_fetch_jsonl``, returning one row per line."""
        return read_fetch_jsonl(self._spark, f"{self.folder}/manifest", MANIFEST_SCHEMA)

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return ``file_name`` and ``file_bytes`` for all files, without opening them."""

    @abstractmethod
    def with_contents(self, fetches: DataFrame) -> DataFrame:
        """Add ``content`` to materialized rows with the ``sizes`` columns, skipping oversized or unreadable files."""


class BinaryFileCrawl(SavedCrawl):
    """Reader using Spark's binaryFile source. Works on any file system, but lists all files on the driver."""

    def sizes(self) -> DataFrame:
        # The scan skips empty files, but its input file list includes them.
        names = input_files(self._files).select(self._name(F.col("value")))
        non_empty = self._files.select(
            self._name(F.col("_metadata.file_path")),
            F.col("length").alias("file_bytes"),
        )
        return names.join(self._in_few_tasks(non_empty), "file_name", "left").fillna(0)

    def with_contents(self, fetches: DataFrame) -> DataFrame:
        within_limit = self._files.filter(F.col("length") <= self._max_page_bytes)
        contents = self._in_few_tasks(
            within_limit.select(self._name(F.col("_metadata.file_path")), "content")
        )
        empty = fetches.filter(F.col("file_bytes") == 0).withColumn(
            "content", F.lit(b"")
        )
        return contents.join(broadcast_if_small(fetches), "file_name").unionByName(
            empty
        )

    @cached_property
    def _files(self) -> DataFrame:
        read_options = {
            "recursiveFileLookup": True,
            "ignoreCorruptFiles": True,
            "ignoreMissingFiles": True,
        }
        folders = (
            [escape_glob(self._pages)]
            if SharedPath(self._spark, self._pages).exists()
            else []
        )
        return self._spark.read.load(folders, "binaryFile", **read_options)

    def _in_few_tasks(self, scan: DataFrame) -> DataFrame:
        """Coalesce the scan. Spark's multi-megabyte file open cost would otherwise create a task per few pages."""
        file_count = len(self._files._jdf.inputFiles())
        return scan.coalesce(
            max(
                self._spark.sparkContext.defaultParallelism,
                file_count // FILES_PER_TASK,
            )
        )

    def _name(self, uri: Column) -> Column:
        path = F.url_decode(
            F.replace(
                F.regexp_replace(uri, _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")
            )
        )
        return F.substr(
            path, F.lit(len(re.sub(_SCHEME_AND_HOST, "", self._pages)) + 2)
        ).alias("file_name")


class DistributedCrawl(SavedCrawl):
    """Lists files breadth-first and reads them on executors. No process holds all names, and no HTML is shuffled."""

    def sizes(self) -> DataFrame:
        location = self._task_location()

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(location)
            for folder in (
                name for batch in batches for name in batch["file_name"].to_pylist()
            ):
                entries = fs.get_file_info(
                    FileSelector(f"{root}/{folder}".rstrip("/"), allow_not_found=True)
                )
                entries = [
                    entry
                    for entry in entries
                    if not entry.base_name.startswith(("_", "."))
                ]
                names = pa.array(
                    [entry.path[len(root) + 1 :] for entry in entries], pa.string()
                )
                sizes = pa.array(
                    [entry.size if entry.is_file else None for entry in entries],
                    pa.int64(),
                )
                yield pa.record_batch({"file_name": names, "file_bytes": sizes})

        levels = []
        folders = self._spark.range(1).select(F.lit("").alias("file_name"))
        while folder_count := folders.count():
            repartitioned = folders.repartition(
                min(folder_count, get_hash_bucket_count(folders))
            )
            levels.append(
                materialize(
                    repartitioned.mapInArrow(
                        list_folders, "file_name string, file_bytes bigint"
                    )
                )
            )
            folders = levels[-1].filter(F.col("file_bytes").isNull())
        return reduce(DataFrame.union, levels).dropna()

    def with_contents(self, fetches: DataFrame) -> DataFrame:
        location = self._task_location()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(location)

            def read_file(name: str) -> bytes | None:
                with suppress(OSError), fs.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    return file.read()

            for batch in batches:
                chunk_ids = np.cumsum(batch["file_bytes"].to_numpy()) // PORTION_BYTES
                for chunk in (
                    batch.filter(chunk_ids == chunk_id)
                    for chunk_id in np.unique(chunk_ids)
                ):
                    yield chunk.append_column(
                        "content",
                        pa.array(
                            map(read_file, chunk["file_name"].to_pylist()), pa.binary()
                        ),
                    )

        within_limit = fetches.filter(F.col("file_bytes") <= self._max_page_bytes)
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism,
            fetches.count() // FILES_PER_TASK,
        )
        schema = StructType(
            [*within_limit.schema, *StructType.fromDDL("content binary")]
        )
        return (
            within_limit.repartition(num_partitions, "fetch_id")
            .mapInArrow(read_files, schema)
            .dropna(subset="content")
        )

    def _task_location(self) -> str:
        return quote(re.sub("^s3[an]:", "s3:", self._pages), safe=":/@")


def open_saved_crawl(spark: SparkSession, folder: str) -> SavedCrawl:
    """Open a crawl, using the distributed reader if its scheme is supported and its manifest can't be broadcast."""
    crawl = BinaryFileCrawl(spark, folder)
    use_distributed = crawl.folder.startswith(_TASK_SCHEMES) and not is_small(
        crawl.manifest()
    )
    return DistributedCrawl(spark, folder) if use_distributed else crawl


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with decoded ``html``, or set ``decode_error`` if decoding fails.

    Encoding precedence is the row's ``charset``, a byte order mark, the page's own declaration, then UTF-8.
    Decoding runs in Python because Spark supports only a few charsets, none of them Central European.
    """

    def detect_charset(content: bytes) -> str:
        bom_charsets = (
            charset
            for bom, charset in _BYTE_ORDER_MARKS.items()
            if content.startswith(bom)
        )
        declared_charsets = filter(
            None, _DECLARATION.findall(content[:_DECLARATION_BYTES])
        )
        return next(bom_charsets, None) or next(declared_charsets, b"utf-8").decode()

    def decode(content: bytes, charset: str | None) -> tuple[bytes | None, str | None]:
        try:
            return content.decode(charset or detect_charset(content)).encode(), None
        except (LookupError, ValueError) as error:
            return None, str(error)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            html, errors = zip(
                *map(decode, batch["content"].to_pylist(), batch["charset"].to_pylist())
            )
            decoded = batch.drop_columns("content").append_column(
                "html", pa.array(html, pa.string())
            )
            yield decoded.append_column("decode_error", pa.array(errors, pa.string()))

    schema = StructType(
        [
            *pages.drop("content").schema,
            *StructType.fromDDL("html string, decode_error string"),
        ]
    )
    return pages.mapInArrow(decode_batches, schema)

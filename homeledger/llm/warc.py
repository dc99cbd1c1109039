"""Write pages to WARC archives, make whole-file gzip streams seekable, and read records by offset.

An archive gzipped as a single stream must be decompressed from the start to reach any record, so it is neither
splittable nor seekable. ``normalize_archives`` decompresses it once, writes each record as a separate gzip member,
and stores the member offsets in a sidecar index. The result is still a valid ``.warc.gz`` with byte-identical
records, and ``read_records`` can read any subset of them in parallel.

Files are streamed, so a task only needs enough memory for one record rather than a whole archive.
"""

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.bloom import split_by_membership
from homeledger.llm.tasks import (
    SLICE_BYTES,
    Columns,
    create_output_folder,
    create_file,
    split_by_size,
    map_partitions,
    repartition_by_file,
    open_file,
    slice_batches,
)
from homeledger.operators.skew import repartition_if_small, is_small, join_summary
from homeledger.sources.files import SharedPath
from homeledger.sources.scratch import materialize

# Constants defined by the WARC 1.1 specification.
VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
HTTP_RESPONSE = "application/http; msgtype=response"
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PAGE_RECORD_ID = "<urn:page:{}>"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = """
    archive string, offset bigint, length bigint, record_bytes bigint, record_id string, record_type string, url string
"""

STREAM_LEVEL, MEMBER_LEVEL = 1, 4
MAX_HEADER_BYTES = 16 * 2**20
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


class Record(NamedTuple):
    """A WARC record: its raw header, header fields keyed by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``), in one gzip stream per task; return each ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The page with the smallest ``page_id``
    is stored as a response record. The others become revisit records that reference it and hold only the payload's
    length and digest.

    Null HTML is written as an empty payload, and payload size is unlimited. A null URL is written as ``about:blank``.
    Duplicate rows produce duplicate records. A row with a null ``page_id`` becomes a response that is never
    referenced. Other columns are ignored, and empty input produces no archives.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = repartition_if_small(
        pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    )

    dedup_candidates = payloads.filter(F.length("payload") >= min_revisit_bytes)
    hashes = materialize(
        _with_content_hash(dedup_candidates).select("page_id", "content")
    )
    originals = hashes.groupBy("content").agg(F.min("page_id").alias("refers_to"))
    revisits = (
        join_summary(hashes, originals, ["content"])
        .filter(F.col("page_id") > F.col("refers_to"))
        .distinct()
    )
    with_references = _with_refers_to(payloads, materialize(revisits))

    write_partition = partial(
        _write_archive, create_output_folder(pages.sparkSession, folder), captured_at
    )
    return materialize(map_partitions(with_references, write_partition, "path string"))


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the gzipped archive at each ``path`` into a new folder, with one gzip member per record and an index.

    Returns ``source``, ``path``, ``records`` and ``error`` per archive. If an archive is corrupt or truncated, the
    complete records before the failure are kept, and ``error`` describes the problem.
    """
    output_folder = create_output_folder(archives.sparkSession, folder)

    def normalize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _normalize_archive(source, output_folder)
            for batch in batches
            for source in batch["path"].to_pylist()
        )

    sources = repartition_by_file(archives.select("path").dropna().distinct(), "path")
    return materialize(
        map_partitions(
            sources,
            normalize_partition,
            "source string, path string, records bigint, error string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in a folder of normalized archives, with the ``INDEX_SCHEMA`` columns and ``path``."""
    index = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index.withColumn(
        "path", F.concat(F.lit(f"{SharedPath(spark, folder).uri()}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read records by offset for any subset of the rows returned by ``read_index``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload``, ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1). Revisit records have a null payload but report the original's length and digest.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, stop in split_by_size(batch["record_bytes"].to_numpy()):
                rows = [
                    _describe_record(record)
                    for record in _read_records_at_offsets(
                        batch[start:stop].to_pylist()
                    )
                ]
                yield {name: [row[name] for row in rows] for name in rows[0]}

    schema = """
        record_id string, record_type string, url string, refers_to string,
        payload binary, payload_bytes bigint, payload_digest string
    """
    return map_partitions(
        index.select("path", "offset", "length", "record_bytes"), read_partition, schema
    )


def read_pages(index: DataFrame) -> DataFrame:
    """Run ``read_records`` on ``write_archives`` output, parsing ``page_id`` and ``refers_to`` as page ids."""
    pattern = PAGE_RECORD_ID.format(r"(-?\d+)")
    source_columns = {"page_id": "record_id", "refers_to": "refers_to"}
    parsed_ids = {
        name: F.regexp_extract(column, pattern, 1).try_cast("bigint")
        for name, column in source_columns.items()
    }
    return read_records(index).withColumns(parsed_ids)


def split_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, splitting by Content-Length so blocks can contain arbitrary bytes."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            if not (line := stream.readline(MAX_HEADER_BYTES - len(header))):
                raise ValueError("a record's header has no end")
            header += line
        fields = _parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield Record(
            bytes(header), fields, _read_block(stream, int(fields["content-length"]))
        )


def _with_content_hash(pages: DataFrame) -> DataFrame:
    return pages.withColumn("content", F.unhex(F.sha2("payload", 256)))


def _with_refers_to(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Add ``refers_to``. If ``revisits`` is too large to broadcast, shuffle only the pages that may be revisits."""

    def join_revisits(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            _with_content_hash(left)
            .join(right, ["page_id", "content"], "left")
            .drop("content")
        )

    if is_small(revisits):
        return join_revisits(pages, F.broadcast(revisits))
    responses, possible_revisits = split_by_membership(pages, revisits, "page_id")
    return responses.unionByName(
        join_revisits(possible_revisits, revisits), allowMissingColumns=True
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so memory usage is bounded by the stream size even if the length is corrupt."""
    block = bytearray()
    while len(block) < length:
        if not (chunk := stream.read(min(length - len(block), SLICE_BYTES))):
            raise ValueError("a record is cut off")
        block += chunk
    return bytes(block)


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_record(
    captured_at: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    digest = _sha1_base32(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": (
            f"<urn:sha1:{digest}>"
            if page_id is None
            else PAGE_RECORD_ID.format(page_id)
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=_VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": PAGE_RECORD_ID.format(refers_to),
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([VERSION_LINE, header.encode(), b"\r\n", block, RECORD_END])


def _write_archive(
    folder: str, captured_at: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with (
        create_file(path) as file,
        gzip.GzipFile("", "wb", STREAM_LEVEL, file, mtime=0) as stream,
    ):
        for page in chain([first_page], pages):
            stream.write(_build_page_record(captured_at, **page))
    yield {"path": [path]}


def _normalize_archive(source: str, folder: str) -> Columns:
    """Rewrite an archive with one gzip member per record, and write its index.

    The output name includes a hash of the full source path, since archives in different folders may share a name.
    """
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{source.rpartition('/')[2]}"
    record_count, error = 0, None
    with (
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index_file,
        create_file(f"{folder}/{name}") as archive,
        open_file(source) as source_file,
    ):
        try:
            for record in split_records(gzip.GzipFile(fileobj=source_file, mode="rb")):
                raw_record = record.header + record.block + RECORD_END
                member = gzip.compress(raw_record, MEMBER_LEVEL, mtime=0)
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_bytes": len(raw_record),
                }
                archive.write(member)
                index_file.write(
                    f"{json.dumps(entry | _record_identifiers(record))}\n".encode()
                )
                record_count += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {
        "source": [source],
        "path": [f"{folder}/{name}"],
        "records": [record_count],
        "error": [error],
    }


def _read_records_at_offsets(entries: list[dict]) -> Iterator[Record]:
    for path, archive_entries in groupby(entries, lambda entry: entry["path"]):
        with open_file(path) as archive:
            for entry in archive_entries:
                member = archive.read_at(entry["length"], entry["offset"])
                yield next(split_records(io.BytesIO(gzip.decompress(member))))


def _record_identifiers(record: Record) -> dict:
    get_field = record.fields.get
    return {
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "url": get_field("warc-target-uri"),
    }


def _describe_record(record: Record) -> dict:
    http_header, payload = b"", record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if record.fields.get("warc-type") == "revisit":
        content_length = _parse_fields(http_header).get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = (
            record.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        size, digest = len(payload), _sha1_base32(payload)
    payload_fields = {
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
    return (
        _record_identifiers(record)
        | {"refers_to": record.fields.get("warc-refers-to")}
        | payload_fields
    )

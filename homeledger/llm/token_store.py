"""Store token ids in binary shards with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly, so all frames share a
dictionary trained on serialized id arrays. A store is a folder containing:

- ``dictionary.zstd``: the compression dictionary.
- ``shard-<n>.tokens``: a ``HEADER`` with the bytes per id and the dictionary's SHA-256, followed by the frames.
- ``shard-<n>.index``: one ``INDEX_ENTRY`` per document, sorted by ascending ``doc_id`` across all shards.
- ``manifest``: a Parquet table with one row per shard. It is written last, so a store without it is incomplete.

Null or empty text is stored as just the end id, and each text is one frame regardless of length. Duplicate rows
are preserved, and rows with the same id are ordered by text. Rows with a null ``doc_id`` cannot be ordered
and are dropped. Empty input produces a store with no shards.
"""

import hashlib
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homeledger.llm.corpus import select_texts_with_id
from homeledger.llm.tasks import (
    Columns,
    WorkerResource,
    create_output_folder,
    create_file,
    split_by_size,
    map_partitions,
    map_slices,
    repartition_by_file,
    open_file,
    slice_batches,
)
from homeledger.llm.token_ids import (
    CachedWordEncoder,
    flatten_ids,
    unflatten_ids,
    packed_ids,
)
from homeledger.llm.words import counts_to_offsets
from homeledger.sources.files import SharedPath
from homeledger.sources.scratch import materialize

MAGIC = b"TOKZSTD1"
HEADER = "<8sB32s"
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("n_tokens", "<u4")]
)
DICTIONARY_FILE = "dictionary.zstd"

DICTIONARY_BYTES = 110 * 2**10
SHORT_TEXT_BYTES = 8 * 2**10
COMPRESSION_LEVEL = 3
_WORDS_PER_CALL = 256


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    wordwise: bool = False,
    dictionary_sample_size: int = 2_000,
) -> None:
    """Tokenize each text using a ``tokenizers`` file, append ``end_id``, and write the ids to a new folder.

    ``wordwise`` encodes each distinct word only once, which is much faster. It is correct for tokenizers
    that drop whitespace or attach it to the next word. The dictionary is trained on a uniform sample of at most
    ``dictionary_sample_size`` short documents; the choice of sample affects only file size.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)
    serializer = WorkerResource(
        spark, tokenizer_file, partial(_Serializer, end_id=end_id, wordwise=wordwise)
    )
    texts = select_texts_with_id(documents)

    step = documents.count() // dictionary_sample_size + 1
    sampled_texts = texts.filter(
        (F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)
        & (F.octet_length("text") <= SHORT_TEXT_BYTES)
    )
    samples = map_slices(
        sampled_texts,
        "text",
        lambda batch: {"ids": serializer.get().serialize(batch["text"])},
        "ids binary",
    )
    with create_file(f"{folder}/{DICTIONARY_FILE}") as stream:
        stream.write(
            _train_dictionary(
                materialize(samples)
                .limit(dictionary_sample_size)
                .toArrow()["ids"]
                .to_pylist()
            )
        )

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint"
    shards = map_partitions(
        sorted_texts, partial(_write_shard, folder, serializer), schema
    )
    # The unpartitioned window only processes per-shard totals. Offsets within a shard are derived from its index.
    start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``doc_ids`` is given, only those documents' frames are read. If ``packed`` is set, the ids are returned as
    packed little-endian unsigned 32-bit integers instead of an array.
    """
    shards = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        requested_ids = F.lit(list(doc_ids)).cast("array<bigint>")
        shards = shards.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(
                    F.col("first_doc_id"), F.col("last_doc_id")
                ),
            )
        )
    folder = SharedPath(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            for columns in _read_shard(folder, shard["shard"], shard["start"], doc_ids):
                yield (
                    {**columns, "token_ids": packed_ids(columns["token_ids"])}
                    if packed
                    else columns
                )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        repartition_by_file(shards.select("shard", "start"), "shard"),
        read_partition,
        schema,
    )


class _Serializer:
    """Tokenizes texts, appends the end id, and packs the ids as the narrowest little-endian integers that fit."""

    def __init__(self, tokenizer_json: bytes, end_id: int, wordwise: bool):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = (
            CachedWordEncoder(self._encode_words).encode
            if wordwise
            else self._encode_texts
        )
        self.width = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 2**16 else 4
        )

    def serialize(self, texts: pa.Array) -> pa.Array:
        ids, counts = flatten_ids(self._encode(texts))
        return packed_ids(
            unflatten_ids(np.insert(ids, np.cumsum(counts), self._end_id), counts + 1),
            self.width,
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, counts = [], []
        for word_batch in batched(words, _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        return unflatten_ids(np.array(ids, np.int32), np.concatenate(counts))


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw samples if there are too few to train on."""
    samples = sorted(samples)
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=64, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join([MAGIC, *samples])[:DICTIONARY_BYTES]


def _load_dictionary(folder: str) -> tuple[zstandard.ZstdCompressionDict, bytes]:
    with open_file(f"{folder}/{DICTIONARY_FILE}") as stream:
        content = stream.read()
    return zstandard.ZstdCompressionDict(content), hashlib.sha256(content).digest()


def _shard_file(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:06d}.{extension}"


def _write_shard(
    folder: str, serializer: WorkerResource, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Write one sorted partition as a shard. File names and contents are deterministic, so retries are idempotent."""
    slices = slice_batches(batches, "text")
    if (first_batch := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    width = serializer.get().width
    dictionary, dictionary_hash = _load_dictionary(folder)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True, write_dict_id=False
    )

    doc_count = token_count = 0
    with (
        create_file(_shard_file(folder, shard, "index")) as index_file,
        create_file(_shard_file(folder, shard, "tokens")) as data_file,
    ):
        data_file.write(struct.pack(HEADER, MAGIC, width, dictionary_hash))
        for batch in chain([first_batch], slices):
            arrays = serializer.get().serialize(batch["text"]).to_pylist()
            frames = list(map(compressor.compress, arrays))
            entries = np.empty(len(batch), INDEX_ENTRY)
            entries["doc_id"], entries["size"] = batch["doc_id"], list(map(len, frames))
            entries["offset"] = (
                data_file.tell() + counts_to_offsets(entries["size"])[:-1]
            )
            entries["n_tokens"] = [len(array) // width for array in arrays]
            data_file.write(b"".join(frames))
            index_file.write(entries.tobytes())
            doc_count, token_count = doc_count + len(batch), token_count + int(
                entries["n_tokens"].sum()
            )
    yield {
        "shard": [shard],
        "first_doc_id": first_batch["doc_id"][:1],
        "last_doc_id": batch["doc_id"][-1:],
        "documents": [doc_count],
        "tokens": [token_count],
    }


def _read_shard(
    folder: str, shard: int, start: int, doc_ids: Sequence[int] | None
) -> Iterator[Columns]:
    with open_file(_shard_file(folder, shard, "index")) as index_file:
        entries = np.frombuffer(index_file.read(), INDEX_ENTRY)
    token_offsets = start + counts_to_offsets(entries["n_tokens"])[:-1]
    if doc_ids is not None:
        is_requested = np.isin(entries["doc_id"], doc_ids)
        entries = entries[is_requested]
        token_offsets = token_offsets[is_requested]

    dictionary, dictionary_hash = _load_dictionary(folder)
    decompress = zstandard.ZstdDecompressor(dictionary).decompress
    with open_file(_shard_file(folder, shard, "tokens")) as data_file:
        magic, width, stored_hash = struct.unpack(
            HEADER, data_file.read(struct.calcsize(HEADER))
        )
        if (magic, stored_hash) != (MAGIC, dictionary_hash):
            raise ValueError(
                f"shard {shard} in {folder} was not written with the dictionary beside it"
            )
        for low, high in split_by_size(entries["n_tokens"]):
            frame_locations = entries[low:high][["size", "offset"]].tolist()
            arrays = [
                decompress(data_file.read_at(size, offset))
                for size, offset in frame_locations
            ]
            counts = np.array([len(array) // width for array in arrays])
            yield {
                "doc_id": entries["doc_id"][low:high],
                "start": token_offsets[low:high],
                "n_tokens": counts,
                "token_ids": unflatten_ids(
                    np.frombuffer(b"".join(arrays), f"<u{width}"), counts
                ),
            }

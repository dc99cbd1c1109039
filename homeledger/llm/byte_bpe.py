"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each partition.

Each word is represented as one row per token position. A recursive CTE joins these rows to the merge table and merges
each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins token ids to the vocabulary and
concatenates their bytes in order. No shuffle is needed, and caching lets each worker encode a word only once.

Long words go through the same query in overlapping chunks. A token sequence is a word's encoding if and only if every
adjacent pair is the encoding of its own bytes. So when two chunks agree on the token at their boundary, their tokens
match those of the whole word; otherwise the chunks are combined and re-encoded.

The vocabulary is a ``.tiktoken`` file with one base64 token and its rank per line, including all 256 single bytes.
The ids match those produced by the tiktoken library without special tokens.

Each input row produces one output row: duplicate rows and null ``doc_id`` values are preserved, and empty input
produces empty output. Null or empty text has no ids. There is no limit on text or word length.
"""

import base64
import re
import sys
from functools import cache, partial
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.corpus import select_texts
from homeledger.llm.tasks import Columns, WorkerResource, split_by_size, map_slices
from homeledger.llm.token_ids import (
    CachedWordEncoder,
    flatten_ids,
    unflatten_ids,
    packed_ids,
)
from homeledger.llm.words import (
    flatten_bytes,
    counts_to_group_indices,
    counts_to_offsets,
)

# Pre-tokenization regex that splits text into words for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

STRETCH_BYTES, OVERLAP_BYTES = 40, 12
DECODE_BATCH_SIZE = 2**18

# Two tokens can merge if their concatenated bytes form a token. That token's id is the merge rank.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.token, tail.token AS follower, whole.token AS rank, false AS repeats
FROM (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) AS whole
JOIN vocabulary AS head ON head.hex = whole.hex[:cut]
JOIN vocabulary AS tail ON tail.hex = whole.hex[cut + 1:]
"""

# Each row holds a token, its byte range, and the next token in the word. Merging a pair drops its
# first row, extends its second row, and updates the preceding row's `follower`.
_MERGE_LOOP_TEMPLATE = """
WITH RECURSIVE state (word, start, stop, token, follower, settled) AS (
    SELECT word, start, start + 1, token, follower, false FROM single_bytes
    UNION ALL ({step})
)
"""
_FINAL_TOKENS_SQL = "SELECT word, start, stop, token FROM state WHERE settled"

MERGE_LEFTMOST_PAIRS_SQL = _MERGE_LOOP_TEMPLATE.format(step="""
    WITH best AS (
        SELECT word, min((rank::BIGINT << 32) + stop) AS choice,
               (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS middle,
               arg_min(start, (rank::BIGINT << 32) + stop) AS opening
        FROM state JOIN merges USING (token, follower)
        WHERE NOT settled
        GROUP BY word
    )
    SELECT word, if(start = middle, opening, start), stop, if(start = middle, merged, token),
           if(stop = opening, merged, follower), merged IS NULL
    FROM state LEFT JOIN best USING (word)
    WHERE NOT settled AND start IS DISTINCT FROM opening
    """)

# Boundary mismatches occur in runs such as "aaaa", where merging one pair per step takes quadratic time. This query
# gives the same tokens in fewer steps for any vocabulary: if the leftmost pair's merge has `repeats` set, later steps
# would merge its other occurrences left to right, so they are batched. Overlapping occurrences merge alternately.
MERGE_WITH_REPEATS_SQL = _MERGE_LOOP_TEMPLATE.format(step="""
    WITH pairs AS MATERIALIZED (
        SELECT word, start, stop, rank, repeats FROM state JOIN merges USING (token, follower) WHERE NOT settled
    ), lowest AS (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY start) AS place
        FROM pairs JOIN (SELECT word, min(rank) AS rank FROM pairs GROUP BY word) USING (word, rank)
    ), chosen AS MATERIALIZED (
        SELECT word, rank, stop - start AS width, unnest(range(min(start), max(stop), 2 * width))::INTEGER AS opening
        FROM lowest WHERE place = 1 OR repeats
        GROUP BY word, rank, width, start - (stop - start) * place
    )
    SELECT own.word, coalesce(behind.opening, start), stop, coalesce(behind.rank, token),
           coalesce(ahead.rank, follower), own.word NOT IN (SELECT word FROM chosen)
    FROM state AS own
    ANTI JOIN chosen ON chosen.word = own.word AND chosen.opening = start
    LEFT JOIN chosen AS behind ON behind.word = own.word AND behind.opening + behind.width = start
    LEFT JOIN chosen AS ahead ON ahead.word = own.word AND ahead.opening = stop
    WHERE NOT settled
    """)

# A token is only ever produced by the final merge in the encoding of its own bytes, so other merges can be pruned.
# `repeats` is set unless the merged token is an input to a lower-rank merge, which could take priority.
PRUNE_MERGES_SQL = f"""
CREATE TABLE used AS {MERGE_LEFTMOST_PAIRS_SQL}
SELECT token, follower, rank FROM state JOIN merges USING (token, follower) WHERE rank = word;
CREATE OR REPLACE TABLE merges AS
SELECT *, rank NOT IN (SELECT part FROM (SELECT unnest([token, follower]) AS part, rank FROM used) WHERE rank < part)
          AS repeats
FROM used
"""

DECODE_BYTES_SQL = """
SELECT document, unhex(string_agg(coalesce(hex, 'EFBFBD'), '' ORDER BY position)) AS decoded
FROM placed_ids LEFT JOIN vocabulary USING (token)
GROUP BY document
"""


def encode_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``token_ids``."""
    codec = _create_worker_codec(documents, ranks_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "token_ids": codec.get().encode(batch["text"]),
        }

    return map_slices(
        select_texts(documents),
        "text",
        encode_batch,
        "doc_id bigint, token_ids array<int>",
    )


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each ``token_ids`` array, returning ``doc_id`` and the ``decoded`` bytes.

    A null array decodes to empty bytes. Null and out-of-vocabulary ids decode to the bytes of U+FFFD.
    """
    codec = _create_worker_codec(encoded, ranks_file)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["token_ids"]
        filled = unflatten_ids(
            ids.flatten().fill_null(-1).to_numpy(),
            ids.value_lengths().fill_null(0).to_numpy(),
        )
        return {"doc_id": batch["doc_id"], "decoded": codec.get().decode(filled)}

    token_ids_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")
    )
    return map_slices(
        token_ids_df, "token_ids", decode_batch, "doc_id bigint, decoded binary"
    )


def encode_and_decode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Round-trip in one pass, returning ``doc_id``, ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the token ids as little-endian uint32 values.
    """
    codec = _create_worker_codec(documents, ranks_file)

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.get().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.value_lengths(),
            "packed_ids": packed_ids(ids),
            "decoded": codec.get().decode(ids),
        }

    schema = "doc_id bigint, n_tokens bigint, packed_ids binary, decoded binary"
    return map_slices(select_texts(documents), "text", round_trip_batch, schema)


@cache
def spelt_out(pattern: str = SPLIT_PATTERN) -> str:
    """Expand the pattern's character classes into the explicit code point ranges that tiktoken matches.

    Regex engines use different Unicode versions, so they classify thousands of recently added letters differently.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    @cache
    def expand_char_class(char_class: str) -> str:
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        code_points = np.frombuffer(
            encoding.decode(encoding.encode_ordinary(all_chars)).encode("utf-32-le"),
            "<u4",
        )
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"\\U{run[0]:08X}-\\U{run[-1]:08X}" for run in runs)

    class_pattern = r"\\p\{\w+\}|\\s"
    bracketed = re.sub(
        rf"\[(.*?)\]|({class_pattern})", r"[\1\2]", pattern.replace(r"\S", r"[^\s]")
    )
    return re.sub(class_pattern, lambda match: expand_char_class(match[0]), bracketed)


def _create_worker_codec(df: DataFrame, ranks_file: str) -> WorkerResource:
    return WorkerResource(
        df.sparkSession, ranks_file, partial(Codec, split_pattern=spelt_out())
    )


class Codec:
    """Per-worker BPE codec backed by an in-process database holding the vocabulary and merge table."""

    def __init__(self, ranks: bytes, split_pattern: str):
        fields = ranks.split()
        tokens = [base64.b64decode(token) for token in fields[::2]]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._ids = np.array(fields[1::2]).astype(np.int32)
        self._byte_ids = self._ids[[tokens.index(bytes([byte])) for byte in range(256)]]
        self._split = re.compile(split_pattern).findall
        self._wordwise = CachedWordEncoder(self._encode_unseen)

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register(
            "ranks", pa.table({"token": self._ids, "bytes": self._tokens})
        )
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS hex FROM ranks"
        )
        self._database.execute(CREATE_MERGES_SQL)
        data, offsets = flatten_bytes(self._tokens)
        self._offer_words(self._ids, data, offsets[:-1], offsets[1:])
        self._database.execute(PRUNE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._wordwise.encode(texts)

    def decode(self, token_ids: pa.ListArray) -> list[bytes]:
        decoded = {}
        for start, stop in split_by_size(
            token_ids.value_lengths().to_numpy(), DECODE_BATCH_SIZE
        ):
            ids, counts = flatten_ids(token_ids[start:stop])
            doc_idx, positions = counts_to_group_indices(counts)
            self._offer(
                "placed_ids", document=start + doc_idx, position=positions, token=ids
            )
            result = self._database.sql(DECODE_BYTES_SQL).to_arrow_table()
            decoded.update(
                zip(result["document"].to_pylist(), result["decoded"].to_pylist())
            )
        return [decoded.get(doc_idx, b"") for doc_idx in range(len(token_ids))]

    def _encode_unseen(self, texts: list[str]) -> pa.ListArray:
        matches = list(map(self._split, texts))
        words = (
            pa.array(chain.from_iterable(matches), pa.large_string())
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        ids = self._contract(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets(list(map(len, matches)))), ids.values
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return each word's token ids. Words already in the vocabulary skip merging."""
        data, offsets = flatten_bytes(words)
        vocab_idx = pc.index_in(words, value_set=self._tokens).fill_null(-1).to_numpy()
        token_by_end = np.full(len(data), -1, np.int32)
        token_by_end[offsets[1:][vocab_idx >= 0] - 1] = self._ids[
            vocab_idx[vocab_idx >= 0]
        ]

        word_idx, position = counts_to_group_indices(
            np.where(vocab_idx < 0, -(-np.diff(offsets) // STRETCH_BYTES), 0)
        )
        starts = offsets[word_idx] + position * STRETCH_BYTES
        is_pending = np.ones(len(word_idx), bool)
        merge_width = 1
        # Start and stop offsets of the token at each chunk's left and right boundary.
        boundary_spans = np.zeros((len(word_idx), 2, 2), np.int64)
        while is_pending.any():
            stops = np.minimum(np.append(starts[1:], len(data)), offsets[word_idx + 1])
            padded_starts = np.maximum(starts - OVERLAP_BYTES, offsets[word_idx])
            padded_stops = np.minimum(stops + OVERLAP_BYTES, offsets[word_idx + 1])
            self._offer_words(
                np.flatnonzero(is_pending),
                data,
                padded_starts[is_pending],
                padded_stops[is_pending],
            )
            merge_sql = (
                MERGE_LEFTMOST_PAIRS_SQL if merge_width == 1 else MERGE_WITH_REPEATS_SQL
            )
            chunk_idx, start, stop, token = (
                self._database.sql(merge_sql + _FINAL_TOKENS_SQL).fetchnumpy().values()
            )

            pending_idx, byte_offset = counts_to_group_indices(
                (stops - starts) * is_pending
            )
            token_by_end[starts[pending_idx] + byte_offset] = -1
            ends_in_chunk = (starts[chunk_idx] < stop) & (stop <= stops[chunk_idx])
            token_by_end[stop[ends_in_chunk] - 1] = token[ends_in_chunk]
            for side, boundary in enumerate((starts[chunk_idx], stops[chunk_idx])):
                at_boundary = (start <= boundary) & (boundary < stop)
                boundary_spans[chunk_idx[at_boundary], side] = np.column_stack(
                    [start[at_boundary], stop[at_boundary]]
                )

            # In runs such as "aaaa", a mismatch propagates across boundaries, so combine more chunks on each pass.
            indices = np.arange(len(word_idx))
            is_interior = starts > offsets[word_idx]
            is_mismatch = is_interior & (
                boundary_spans[:, 0] != np.roll(boundary_spans[:, 1], 1, axis=0)
            ).any(1)
            last_mismatch = np.maximum.accumulate(indices * is_mismatch)
            drop_mask = (
                is_mismatch[last_mismatch]
                & (word_idx[last_mismatch] == word_idx)
                & (indices - last_mismatch < merge_width)
            )
            is_pending = np.append(drop_mask[1:], False)[~drop_mask]
            merge_width = 8 * merge_width
            word_idx = word_idx[~drop_mask]
            starts = starts[~drop_mask]
            boundary_spans = boundary_spans[~drop_mask]
        return unflatten_ids(
            token_by_end[token_by_end >= 0],
            np.diff(counts_to_offsets(token_by_end >= 0)[offsets]),
        )

    def _offer_words(
        self,
        word_ids: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Register ``single_bytes`` with one row per byte, treating each ``starts`` to ``stops`` range as a word."""
        word_idx, position = counts_to_group_indices(stops - starts)
        start = starts[word_idx] + position
        token = self._byte_ids[data[start]]
        next_token = np.where(start + 1 < stops[word_idx], np.roll(token, -1), -1)
        self._offer(
            "single_bytes",
            word=word_ids[word_idx],
            start=start,
            token=token,
            follower=next_token,
        )

    def _offer(self, table: str, **columns: np.ndarray) -> None:
        self._database.register(
            table,
            pa.table(
                {name: values.astype(np.int32) for name, values in columns.items()}
            ),
        )

"""Repair conversations so that user and assistant turns strictly alternate after an optional system turn.

In order of precedence, a turn is *blank* if it contains only ASCII whitespace, a *duplicate* if an earlier turn has the
same role and text, or *truncated* if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always
deleted. Other turns can be kept (K), reassigned to the expected role (R) or deleted (D), and empty turns can be
inserted (I). The minimum-cost edit script is chosen, with ties broken by ASCII order. Roles are compared by their
first letter.

Turns are shuffled once by conversation and sorted by turn. Each task streams through them, carrying only the search
frontier between batches. A conversation's turns and backpointers are buffered until its last turn determines the best
path. Beyond ``buffer_bytes`` they spill to shared storage, so memory use doesn't grow with conversation length.

Null turn numbers sort first and ties are broken by role and text, so a repeated row is flagged as a duplicate. Null
roles and texts are treated as empty, and texts of any length are read in full. Rows with a null ``conv_id`` form one
conversation. Other columns are ignored, and empty input produces empty output.
"""

import hashlib
import pickle
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from itertools import chain, groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.llm.edit_trellis import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    INITIAL_FRONTIER,
    REROLE,
    TRUNCATED,
    EditCosts,
    Step,
    Trellis,
    advance_state,
    next_role,
    trace_back,
)
from homeledger.llm.tasks import (
    SLICE_BYTES,
    create_output_folder,
    create_file,
    open_file,
    remove_file,
)
from homeledger.sources.files import SharedPath
from homeledger.sources.scratch import new_folder

BUFFER_BYTES = 32 * 2**20
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Approximate Python memory overhead per row, excluding its text.
_ROW_BYTES = 250
_SCRIPT_SCHEMA = """
    conv_id bigint, step bigint, edit string, cost bigint, role string, text string, given_turn bigint,
    given_role string, fault string"""
_COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]
_AUDIT_SCHEMA = f"conv_id bigint, {' bigint, '.join(_COUNT_COLUMNS)} bigint, audit string, repaired_sha256 string"


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit script operation, with the resulting turn and the original turn's number, role and fault."""

    letter: str
    cost: int
    role: str | None
    text: str = ""
    given_turn: int | None = None
    given_role: str | None = None
    fault: str | None = None


def compute_edit_scripts(
    turns: DataFrame, costs: EditCosts = EditCosts(), buffer_bytes: int = BUFFER_BYTES
) -> DataFrame:
    """Return one row per original or inserted turn, numbered by ``step``, with its ``edit``, ``cost`` and ``fault``.

    ``role`` is null for deleted turns, and ``given_role`` is null for inserted turns.
    """

    def enumerate_edits(conv_id: int | None, script: Iterator[Edit]) -> Iterator[tuple]:
        return ((conv_id, step, *edit) for step, edit in enumerate(script))

    return _map_scripts(turns, enumerate_edits, _SCRIPT_SCHEMA, costs, buffer_bytes)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), buffer_bytes: int = BUFFER_BYTES
) -> DataFrame:
    """Return the repaired conversations, ready for formatting.

    ``turn`` increases within each conversation, and ``edit`` is the operation that produced the turn.
    """
    repaired = compute_edit_scripts(turns, costs, buffer_bytes).where(
        F.col("edit") != DELETE
    )
    return repaired.select(
        "conv_id", F.col("step").alias("turn"), "role", "text", "edit"
    )


def audit_conversations(
    turns: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    buffer_bytes: int = BUFFER_BYTES,
) -> DataFrame:
    """Return one row per conversation summarizing its data quality issues and repairs.

    ``gaps`` counts missing turn numbers, each fault column counts the turns with that fault, and ``illegal`` counts
    invalid role transitions. ``audit`` is the edit script, and ``repaired_sha256`` is the digest of the repaired turns
    as ``role:text`` lines. If ``expected`` is provided, the result has one row per distinct ``conv_id`` in it, and ids
    with no turns are reported as empty conversations.
    """
    audits = _map_scripts(turns, _audit_script, _AUDIT_SCHEMA, costs, buffer_bytes)
    if expected is None:
        return audits
    expected_ids = expected.select(
        F.col("conv_id").cast("bigint").alias("wanted")
    ).distinct()
    joined = expected_ids.join(
        audits, F.col("wanted").eqNullSafe(F.col("conv_id")), "left"
    )
    defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", F.col("wanted"))
        .select(audits.columns)
        .fillna(defaults)
    )


def _audit_script(conv_id: int | None, script: Iterator[Edit]) -> Iterator[tuple]:
    counts = Counter()
    opcodes = bytearray()
    digest = hashlib.sha256()
    separator = ""
    previous = None
    for edit in script:
        opcodes += edit.letter.encode()
        counts["cost"] += edit.cost
        counts[edit.fault] += 1
        if edit.letter != DELETE:
            digest.update(f"{separator}{edit.role}:{edit.text}".encode())
            separator = "\n"
        if edit.letter == INSERT:
            continue
        if previous:
            counts["illegal"] += (
                previous.given_role[:1] + edit.given_role[:1]
                not in VALID_ROLE_TRANSITIONS
            )
            if previous.given_turn is not None:
                counts["gaps"] += max(edit.given_turn - previous.given_turn - 1, 0)
        previous = edit
    yield conv_id, *[
        min(counts[name], 2**63 - 1) for name in _COUNT_COLUMNS
    ], opcodes.decode(), digest.hexdigest()


def _map_scripts(
    turns: DataFrame,
    script_to_rows: Callable[[int | None, Iterator[Edit]], Iterator[tuple]],
    schema: str,
    costs: EditCosts,
    buffer_bytes: int,
) -> DataFrame:
    """Apply ``script_to_rows`` to each conversation's id and edit script, and return the resulting rows."""
    spark = turns.sparkSession
    column_names = StructType.fromDDL(schema).names
    spill_dir = create_output_folder(spark, new_folder(spark, "waiting-turns"))
    SharedPath(spark, spill_dir).remove_at_exit()

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trellis = Trellis(costs)

        def process_conversation(
            conv_id: int | None, rows: Iterator[tuple]
        ) -> Iterator[tuple]:
            with closing(_Backlog(spill_dir, buffer_bytes)) as buffer:
                yield from script_to_rows(
                    conv_id,
                    _build_edit_script(map(itemgetter(1), rows), trellis, buffer),
                )

        conversations = groupby(
            chain.from_iterable(map(_iter_turns, batches)), itemgetter(0)
        )
        return _to_pandas_batches(
            chain.from_iterable(starmap(process_conversation, conversations)),
            column_names,
        )

    return _sort_and_flag_faults(turns).mapInPandas(repair_partition, schema)


def _sort_and_flag_faults(turns: DataFrame) -> DataFrame:
    """Partition turns by conversation, flag their faults and sort them.

    Duplicates are detected by a separate sort within the same partitions, so tasks don't keep seen texts in memory.
    """
    text_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    df = turns.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *text_cols
    ).repartition("conv_id")
    df = df.withColumn(
        "copy",
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        ),
    )
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    # pandas would cast integer columns with nulls to float, so track nulls in separate boolean columns.
    return df.sortWithinPartitions("conv_id", "turn", "role", "text", "copy").select(
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("conv_id", "turn")],
        *[F.col(name).isNotNull().alias(f"has_{name}") for name in ("conv_id", "turn")],
        *["role", "text", fault.otherwise("").alias("fault")],
    )


def _iter_turns(batch: pd.DataFrame) -> Iterator[tuple[int | None, Turn]]:
    for conv_id, number, has_id, has_number, role, text, fault in zip(
        *[batch[name].tolist() for name in batch]
    ):
        yield conv_id if has_id else None, Turn(
            number if has_number else None, role, text, fault or None
        )


def _to_pandas_batches(
    rows: Iterable[tuple], column_names: list[str]
) -> Iterator[pd.DataFrame]:
    buffer, size_bytes = [], 0
    for row in rows:
        buffer.append(row)
        size_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if size_bytes >= SLICE_BYTES:
            yield pd.DataFrame(buffer, columns=column_names, dtype=object)
            buffer, size_bytes = [], 0
    if buffer:
        yield pd.DataFrame(buffer, columns=column_names, dtype=object)


def _build_edit_script(
    turns: Iterable[Turn], trellis: Trellis, buffer: "_Backlog"
) -> Iterator[Edit]:
    frontier = INITIAL_FRONTIER
    for turn in turns:
        frontier, backpointers = trellis.advance(frontier, turn.role, turn.fault)
        buffer.add(turn, backpointers)
    final_state, n_trailing_inserts = trellis.finish(frontier)

    def build_inserts(state: int, count: int) -> list[Edit]:
        return [
            Edit(
                INSERT, trellis.price(INSERT, None), next_role(advance_state(state, i))
            )
            for i in range(count)
        ]

    for turn, (state, n_inserts, opcode) in buffer.replay(final_state):
        yield from build_inserts(state, n_inserts)
        role = {
            KEEP: turn.role,
            REROLE: next_role(advance_state(state, n_inserts)),
        }.get(opcode)
        yield Edit(
            opcode,
            trellis.price(opcode, turn.fault),
            role,
            turn.text,
            turn.number,
            turn.role,
            turn.fault,
        )
    yield from build_inserts(final_state, n_trailing_inserts)


class _Backlog:
    """Buffer for one conversation's turns and backpointers. The latest stay in memory; older chunks spill to files."""

    def __init__(self, spill_dir: str, buffer_bytes: int):
        self._folder = spill_dir
        self._buffer_bytes = buffer_bytes
        self._turns = []
        self._backpointers = bytearray()
        self._size = 0
        self._turn_files: list[str] = []
        self._backpointer_files: list[str] = []

    def add(self, turn: Turn, backpointers: bytes) -> None:
        if self._size > self._buffer_bytes:
            self._spill()
        self._turns.append(turn)
        self._backpointers += backpointers
        self._size += _ROW_BYTES + len(turn.text)

    def replay(self, final_state: int) -> Iterator[tuple[Turn, Step]]:
        """Yield each turn with its step. A backward pass over just the backpointers finds each chunk's end state."""
        in_memory_steps = trace_back(self._backpointers, final_state)
        end_states = [in_memory_steps[0].state]
        for path in reversed(self._backpointer_files[1:]):
            end_states.append(trace_back(_read_bytes(path), end_states[-1])[0].state)
        for turn_path, backpointer_path, end_state in zip(
            self._turn_files, self._backpointer_files, reversed(end_states)
        ):
            yield from zip(
                starmap(Turn, pickle.loads(_read_bytes(turn_path))),
                trace_back(_read_bytes(backpointer_path), end_state),
            )
        yield from zip(self._turns, in_memory_steps)

    def close(self) -> None:
        for path in self._turn_files + self._backpointer_files:
            remove_file(path)

    def _spill(self) -> None:
        self._turn_files.append(
            self._write(pickle.dumps(list(map(tuple, self._turns))))
        )
        self._backpointer_files.append(self._write(self._backpointers))
        self._turns, self._backpointers, self._size = [], bytearray(), 0

    def _write(self, content: bytes) -> str:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with create_file(path) as file:
            file.write(content)
        return path


def _read_bytes(path: str) -> bytes:
    with open_file(path) as file:
        return file.read()

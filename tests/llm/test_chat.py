"""Tests that chat windows respect the token budget and cover each turn and target once. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from homeledger.llm import jobs
from homeledger.llm.chat import format_conversations, parse_windows
from tests.llm.corpora import LONG_TEXT, has_native_plan
from tests.support.tables import assert_same_rows

BUDGET, HISTORY = 300, 80
EDGE_CASE_FRAGMENTS = [
    "</turn>\n",
    "<turn system>",
    "<\\/turn>",
    "<\\\\turn",
    "<",
    "\\",
    "</tur",
    "n>",
    "😀",
    "$1",
    "\r\n",
    "x" * 40,
]
EDGE_CASE_TURNS = [
    (1, 0, "system", "alone"),
    (2, 0, None, None),
    (2, 1, "assistant", ""),
    (2, 1, "user", "tied"),
    (2, 2, "assistant", "twice"),
    (2, 2, "assistant", "twice"),
    (2, 3, "tool>\n</turn> +%", "odd role"),
    (2, 4, "system", "not the opening"),
    (2, None, "assistant", "unnumbered"),
    (3, -1, "system", "s" * 20_000),
    (3, 0, "user", "?"),
    (3, 1, "assistant", LONG_TEXT),
]


@pytest.fixture(scope="module")
def chats():
    rng, rows = random.Random(4), []
    for conv_id in range(40):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.choice(
            [1, 2, 30]
        )
        for turn, role in enumerate(roles):
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    "".join(
                        rng.choices(
                            EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 3, 3, 9, 60])
                        )
                    ),
                )
            )
    return rows


def collect_windows(turns_df):
    windows_df = parse_windows(
        format_conversations(turns_df, BUDGET, HISTORY, count_tokens=F.length)
    )
    assert has_native_plan(windows_df)
    return sorted(windows_df.collect())


def extract_formatted_turns(window):
    return re.findall(r"<turn .*?</turn>\n", window.text, re.DOTALL)


def test_windows_satisfy_invariants(table, chats):
    windows = collect_windows(table("conversations", chats[::-1]))
    for conv_id, conv_windows in groupby(windows, lambda window: window.conv_id):
        conv_windows, expected_turns = list(conv_windows), [
            row[2:] for row in chats if row[0] == conv_id
        ]
        assert [window.window_index for window in conv_windows] == list(
            range(len(conv_windows))
        )
        assert [
            tuple(turn) for window in conv_windows for turn in window.turns
        ] == expected_turns
        targets = [text for window in conv_windows for text in window.targets]
        assert targets == [text for role, text in expected_turns if role == "assistant"]

        system_turns = extract_formatted_turns(conv_windows[0])[: conv_id % 2]
        previous_turns = []
        for window in conv_windows:
            turns = extract_formatted_turns(window)
            history = turns[len(system_turns) : window.repeated_turns]
            assert (
                "".join(turns) == window.text
                and turns[: len(system_turns)] == system_turns
            )
            assert (
                history == previous_turns[len(previous_turns) - len(history) :]
                and len("".join(history)) <= HISTORY
            )
            assert window.n_tokens == len(window.text) and window.over_budget == (
                window.n_tokens > BUDGET
            )
            assert not window.over_budget or len(turns) == len(system_turns) + 1
            previous_turns += turns[window.repeated_turns :]
        assert len(conv_windows) == 1 or len("".join(previous_turns)) > BUDGET
    assert sum(window.repeated_turns > 1 for window in windows) > 20


def reference_window_boundaries(turn_sizes, has_system):
    """Yield the repeated and new turn counts for each window, using a sequential sliding window."""
    capacity = max(BUDGET - turn_sizes[0] * has_system, 1)
    overlap = min(HISTORY, capacity // 2)
    offsets = [0, *accumulate(turn_sizes[has_system:])]
    spans, window_start = {}, 0
    for start, stop in pairwise(offsets):
        while stop > window_start + capacity:
            window_start += capacity - overlap
        spans.setdefault((window_start, start >= window_start), []).append(
            (start, stop)
        )
    previous_span = []
    for span in spans.values():
        history = [
            start
            for start, _ in previous_span
            if start >= max(span[0][0] - overlap, span[-1][1] - capacity)
        ]
        yield len(history) + has_system if previous_span else 0, len(span) + (
            has_system and not previous_span
        )
        previous_span = span


def test_window_boundaries_match_reference(table, chats):
    for conv_id, conv_windows in groupby(
        collect_windows(table("conversations", chats)), lambda window: window.conv_id
    ):
        conv_windows = list(conv_windows)
        turn_sizes = [
            len(turn)
            for window in conv_windows
            for turn in extract_formatted_turns(window)[window.repeated_turns :]
        ]
        assert [
            (window.repeated_turns, len(window.turns)) for window in conv_windows
        ] == list(reference_window_boundaries(turn_sizes, conv_id % 2))


def test_precomputed_token_counts_take_precedence(table):
    turns_df = table("conversations", [(1, turn, "user", "hi") for turn in range(3)])
    with_counts_df = turns_df.withColumn("tokens", F.when(F.col("turn") < 2, 200))
    windows = sorted(
        format_conversations(
            with_counts_df, BUDGET, 0, F.length, counts_column="tokens"
        ).collect()
    )
    tag_overhead = len("<turn user></turn>\n")
    assert [window.n_tokens for window in windows] == [
        200 + tag_overhead,
        200 + tag_overhead,
        2 + tag_overhead,
    ]


def test_skew_handling_does_not_change_windows(table, chats, request):
    turns_df = table("conversations", chats + EDGE_CASE_TURNS[:-1])
    expected = collect_windows(turns_df)
    request.getfixturevalue("tiny_tasks")
    assert collect_windows(turns_df) == expected


def test_edge_case_turns(table):
    def sha256(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    expected = []
    for conv_id, rows in groupby(EDGE_CASE_TURNS, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in rows]
        targets = [text for role, text in turns if role == "assistant"]
        lines = [f"{role}\n{text}\n" for role, text in turns]
        expected.append(
            (conv_id, len(turns), sha256(lines), len("".join(targets)), sha256(targets))
        )
    digests_df = jobs.conversation_digests(
        table("conversations", [*EDGE_CASE_TURNS[::-1], (None, 0, "user", "nobody's")])
    )
    assert_same_rows(
        digests_df.drop("formatted_chars", "n_windows").collect(), expected
    )


def test_empty_input(table):
    assert jobs.conversation_digests(table("conversations", [])).isEmpty()

"""Tests that conversation repairs match an exhaustive search over edit scripts. All chat turns are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby, pairwise, product

import pytest

from homeledger.llm import conversation_repair, jobs
from homeledger.llm.chat import format_conversations
from homeledger.llm.conversation_repair import (
    audit_conversations,
    compute_edit_scripts,
    repair_conversations,
)
from homeledger.llm.edit_trellis import INITIAL_FRONTIER, EditCosts, Trellis, trace_back
from tests.llm.corpora import LONG_TEXT
from tests.support.tables import assert_same_rows

EMPTY_DIGEST = hashlib.sha256().hexdigest()


def find_turn_faults(turns):
    seen = set()
    for role, text in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = (role, text) in seen
        seen.add((role, text))
        yield (
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else None if non_whitespace[-1] in ".!?" else "truncated"
            )
        )


def find_min_cost_repair(roles, faults, costs=EditCosts()):
    """Return the optimal cost, edit script and resulting roles by trying every edit after each valid role prefix."""

    @cache
    def search(index, role_prefix):
        if (
            not re.fullmatch("s?(ua)*u?", role_prefix)
            or len(role_prefix) > 2 * len(roles) + 2
        ):
            return None
        transitions = [
            (costs.insert, "I", role, index) for role in ("user", "assistant")
        ]
        if index < len(roles):
            transitions.append((costs.delete, "D", None, index + 1))
            if faults[index] not in ("blank", "duplicate"):
                penalty = costs.truncated * (faults[index] == "truncated")
                transitions.append((penalty, "K", roles[index] or "?", index + 1))
                transitions += [
                    (penalty + costs.rerole, "R", role, index + 1)
                    for role in ("user", "assistant")
                ]
        candidates = (
            [(0, "", ())]
            if index == len(roles) and re.fullmatch("(s?(ua)+)?", role_prefix)
            else []
        )
        for cost, edit, role, next_index in transitions:
            if tail := search(next_index, role_prefix + (role or "")[:1]):
                candidates.append((cost + tail[0], edit + tail[1], (role, *tail[2])))
        return min(candidates, key=lambda candidate: candidate[:2], default=None)

    return search(0, "")


def reference_audits(rows):
    def sort_key(row):
        return row[0] is not None, row[0], row[1] is not None, row[1], row[2], row[3]

    sorted_rows = sorted(
        [(conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows],
        key=sort_key,
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        _, turn_numbers, roles, texts = zip(*group)
        faults = list(find_turn_faults(zip(roles, texts)))
        distinct_turns = {turn for turn in turn_numbers if turn is not None}
        cost, script, repaired_roles = find_min_cost_repair(roles, faults)
        text_iter = iter(texts)
        repaired_turns = [
            (role, "" if edit == "I" else next(text_iter))
            for edit, role in zip(script, repaired_roles)
        ]
        yield (
            conv_id,
            (
                max(distinct_turns) - min(distinct_turns) + 1 - len(distinct_turns)
                if distinct_turns
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                role[:1] + next_role[:1] not in ("su", "ua", "au")
                for role, next_role in pairwise(roles)
            ),
            cost,
            script,
            hashlib.sha256(
                "\n".join(
                    f"{role}:{text}" for role, text in repaired_turns if role
                ).encode()
            ).hexdigest(),
        )


def make_malformed_conversations(conv_ids, max_turns, seed):
    rng = random.Random(seed)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\x0b",
        "cut off",
        "no-break.\xa0",
        "done?\n ",
        *[f"Turn {number}." for number in range(40)],
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(max_turns + 3)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in conv_ids
        for _ in range(rng.randint(1, max_turns))
    ]


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(4, 3, 1, 1), EditCosts(2, 1, 1, 0), EditCosts(9, 9, 2, 0)],
    ids=str,
)
def test_trellis_finds_min_cost_script_with_lexicographic_tiebreak(costs):
    trellis = Trellis(costs)
    turn_types = [
        *product(["system", "user", "assistant"], [None, "truncated"]),
        ("tool", None),
        ("user", "blank"),
    ]
    for turns in (
        turns for length in range(1, 5) for turns in product(turn_types, repeat=length)
    ):
        frontier, backpointers = INITIAL_FRONTIER, b""
        for turn in turns:
            frontier, new_backpointers = trellis.advance(frontier, *turn)
            backpointers += new_backpointers
        state, inserts = trellis.finish(frontier)
        script = (
            "".join(
                "I" * step.inserts + step.edit
                for step in trace_back(backpointers, state)
            )
            + "I" * inserts
        )
        assert script == find_min_cost_repair(*zip(*turns), costs)[1], turns


def test_malformed_conversations_across_arrow_batches(table, settings):
    rows = make_malformed_conversations(
        [None, -(2**63), 2**63 - 1, 2**63 - 2, *range(300)], 9, seed=1
    )
    rows += [
        (1000, 0, "user", LONG_TEXT + "?"),
        (1000, 5, "assistant", "Yes."),
        (1000, 5, "assistant", "Yes."),
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_same_rows(
            audit_conversations(table("conversations", rows)).collect(),
            reference_audits(rows),
        )


def test_long_conversation_spills_to_disk_and_cleans_up(table, tmp_path, monkeypatch):
    rng = random.Random(2)
    roles = rng.choices(["user", "assistant"], k=120)
    rows = [
        (7, turn, role, f"Turn {turn % 110}{rng.choice('.. ')}")
        for turn, role in enumerate(roles)
    ]
    monkeypatch.setattr(
        conversation_repair,
        "new_folder",
        lambda spark, purpose: str(tmp_path / purpose),
    )
    audits_df = audit_conversations(table("conversations", rows), buffer_bytes=1_000)
    [spill_dir] = tmp_path.iterdir()
    initial_mtime = spill_dir.stat().st_mtime_ns
    assert_same_rows(audits_df.collect(), reference_audits(rows))
    assert spill_dir.stat().st_mtime_ns > initial_mtime and not list(
        spill_dir.iterdir()
    )


def test_spilling_does_not_change_large_conversation_audit(spark):
    turns_df = spark.range(60_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(hash(id) > 0, 'user', 'assistant') AS role",
        "id % 50000 || '.' AS text",
    )
    [in_memory], [spilled] = (
        audit_conversations(turns_df, buffer_bytes=size).collect()
        for size in (2**30, 2**19)
    )
    assert (
        in_memory == spilled
        and in_memory.duplicate > 0
        and len(in_memory.audit) >= 60_000
    )


def test_edit_script_and_repaired_turns(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi."),
        (1, 2, "user", "Hello!"),
        (1, 4, "user", "And th"),
    ]
    turns_df = table("conversations", rows)
    assert_same_rows(
        compute_edit_scripts(turns_df, EditCosts(insert=1, truncated=0))
        .drop("conv_id")
        .collect(),
        [
            (0, "K", 0, "system", "Be brief.", 0, "system", None),
            (1, "K", 0, "user", "Hi.", 1, "user", None),
            (2, "I", 1, "assistant", "", None, None, None),
            (3, "K", 0, "user", "Hello!", 2, "user", None),
            (4, "R", 1, "assistant", "And th", 4, "user", "truncated"),
        ],
    )
    repaired_df = repair_conversations(turns_df)
    assert [f"{row.edit} {row.role}" for row in sorted(repaired_df.collect())] == [
        "K system",
        "K user",
        "R assistant",
    ]
    assert "Hello!" in format_conversations(repaired_df).first().text


def test_repaired_conversations_have_no_illegal_blank_or_truncated_turns(
    spark, sample_dir
):
    assert not jobs.conversation_audits(spark, sample_dir).where("cost > 0").isEmpty()
    post_repair_audits = audit_conversations(
        jobs.repaired_conversations(spark, sample_dir)
    ).collect()
    assert post_repair_audits and {
        row.illegal + row.blank + row.truncated for row in post_repair_audits
    } == {0}


def test_conversations_without_turns(table):
    empty_df = table("conversations", [])
    expected_convs_df = table(
        "conversations", [(4, 0, "user", "a")] * 2 + [(None,) * 4]
    )
    assert (
        audit_conversations(empty_df).isEmpty()
        and repair_conversations(empty_df).isEmpty()
    )
    empty_audit = (0, 0, 0, 0, 0, 0, "", EMPTY_DIGEST)
    assert_same_rows(
        audit_conversations(empty_df, expected_convs_df).collect(),
        [(4, *empty_audit), (None, *empty_audit)],
    )


def test_edit_script_plan_has_single_shuffle(table):
    plan = (
        compute_edit_scripts(table("conversations", []))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "MapInPandas" in plan


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)

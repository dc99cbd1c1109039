"""Single-pass Viterbi search for the minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``.

The pattern is a four-state automaton. For each state, the search tracks the cheapest edit script that reaches it,
breaking ties by ASCII order. Only the scripts' costs and ranks are carried from turn to turn. The scripts themselves
are reconstructed afterwards from backpointers, which take one byte per state and turn.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, KEEP, REROLE, INSERT = EDITS = "DKRI"
BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated turn that is not deleted. Keeping a turn is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Step(NamedTuple):
    """A transition from ``state`` that inserts ``inserts`` turns, then applies ``edit`` to the next input turn."""

    state: int
    inserts: int
    edit: str

    def packed(self) -> int:
        return self.state << 4 | self.inserts << 2 | EDITS.index(self.edit)


# For each state, the cost of its best edit script and that script's rank in ASCII order.
Frontier = tuple[tuple[float, int], ...]
_UNREACHED = (inf, 0)
INITIAL_FRONTIER: Frontier = ((0, 0), _UNREACHED, _UNREACHED, _UNREACHED)


def next_role(state: int) -> str:
    """Return the role for a turn that is inserted or reassigned in this state."""
    return "assistant" if state == AFTER_USER else "user"


def advance_state(state: int, n_turns: int = 1) -> int:
    """Return the state reached after ``n_turns`` turns, each with the role given by ``next_role``."""
    for _ in range(n_turns):
        state = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return state


class Trellis:
    """Advances frontiers one turn at a time. Relative costs keep distinct frontiers few, so results are memoized."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._known: dict[tuple[Frontier, str, str | None], tuple[Frontier, bytes]] = {}

    def advance(
        self, frontier: Frontier, role: str, fault: str | None
    ) -> tuple[Frontier, bytes]:
        """Return the frontier after a turn, along with that turn's backpointers."""
        cache_key = frontier, role[:1] if role[:1] in "sua" else "", fault
        if cache_key not in self._known:
            self._known[cache_key] = self._relax(*cache_key)
        return self._known[cache_key]

    def finish(self, frontier: Frontier) -> tuple[int, int]:
        """Return the best script's state after the last input turn and its number of trailing inserts."""
        candidates = [
            (cost + inserts * self._costs.insert, rank, state, inserts)
            for state, (cost, rank) in enumerate(frontier)
            for inserts in range(3)
            if advance_state(state, inserts) in _ACCEPTING_STATES
        ]
        return min(candidates)[2:]

    def price(self, edit: str, fault: str | None) -> int:
        costs = self._costs
        if edit in (DELETE, INSERT):
            return costs.delete if edit == DELETE else costs.insert
        return costs.rerole * (edit == REROLE) + costs.truncated * (fault == TRUNCATED)

    def _relax(
        self, frontier: Frontier, role_code: str, fault: str | None
    ) -> tuple[Frontier, bytes]:
        best = {}
        for step, target in _candidate_steps(role_code, fault):
            cost, rank = frontier[step.state]
            cost += step.inserts * self._costs.insert + self.price(step.edit, fault)
            candidate = cost, (rank, INSERT * step.inserts + step.edit), step
            best[target] = min(candidate, best.get(target, candidate))

        # One insert and one delete let any state continue like any other, so prune states that trail by more.
        min_cost = min(best.values())[0]
        cutoff = min_cost + self._costs.insert + self._costs.delete
        best = {
            state: candidate
            for state, candidate in best.items()
            if candidate[0] <= cutoff
        }
        order = sorted(best, key=lambda state: best[state][1])
        updated = [
            (
                (best[state][0] - min_cost, order.index(state))
                if state in best
                else _UNREACHED
            )
            for state in STATES
        ]
        return tuple(updated), bytes(
            best[state][2].packed() if state in best else 0 for state in STATES
        )


def _candidate_steps(role_code: str, fault: str | None) -> Iterator[tuple[Step, int]]:
    """Yield each possible step for a turn, along with its target state.

    At most two inserts are tried, because a third would reach the same state as the first.
    """
    for state in STATES:
        for inserts in range(3):
            after_inserts = advance_state(state, inserts)
            yield Step(state, inserts, DELETE), after_inserts
            if fault not in (BLANK, DUPLICATE):
                yield Step(state, inserts, REROLE), advance_state(after_inserts)
                if (after_inserts, role_code) in _TRANSITIONS:
                    yield Step(state, inserts, KEEP), _TRANSITIONS[
                        after_inserts, role_code
                    ]


def trace_back(backpointers: bytes, state: int) -> list[Step]:
    """Reconstruct the best edit script ending in ``state`` from the backpointers, with one step per turn."""
    steps = []
    for offset in reversed(range(0, len(backpointers), len(STATES))):
        packed = backpointers[offset + state]
        state = packed >> 4
        steps.append(Step(state, packed >> 2 & 3, EDITS[packed & 3]))
    return steps[::-1]

"""States, edits, and the forward and backward Viterbi steps for conversation repair.

A well-formed conversation is empty, or has an optional system turn followed by one or more user/assistant turn
pairs. A cost vector holds the cost of repairing the rest of a conversation from each state. Vectors that differ
only by a constant produce the same edits, so they share an index. Only a few such vectors are reachable, so
every step is a lookup in a small precomputed table.
"""

from __future__ import annotations

from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A row's symbol is its index in ROLE_INITIALS (or OTHER_ROLE), plus TRUNCATED if truncated. Unusable rows get UNUSABLE.
ROLE_INITIALS = ("s", "u", "a")
OTHER_ROLE, TRUNCATED, UNUSABLE = 3, 4, 8
SYMBOLS = range(UNUSABLE + 1)

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

CostVector = tuple[int, ...]


class Edit(NamedTuple):
    """An edit operation: its one-letter code, its cost, and the resulting state."""

    initial: str
    cost: int
    state: int

    @property
    def new_role(self) -> str | None:
        """The role that this edit assigns to its turn, if any."""
        if self.initial in (INSERT, REROLE):
            return "user" if self.state == AFTER_USER else "assistant"
        return None


def candidate_edits(state: int, symbol: int) -> list[Edit]:
    """Return the edits that can consume a row in the given state."""
    edits = [Edit(DELETE, EDIT_COSTS[DELETE], state)]
    if symbol != UNUSABLE:
        is_truncated, role = divmod(symbol, TRUNCATED)
        penalty = is_truncated * TRUNCATION_COST
        expected_state = insertion_edit(state).state
        role_state = AFTER_SYSTEM + role
        edits.append(Edit(REROLE, EDIT_COSTS[REROLE] + penalty, expected_state))
        if role_state == expected_state or (state, role_state) == (START, AFTER_SYSTEM):
            edits.append(Edit(KEEP, EDIT_COSTS[KEEP] + penalty, role_state))
    return edits


def insertion_edit(state: int) -> Edit:
    """Return the edit that inserts the next expected turn."""
    return Edit(
        INSERT,
        EDIT_COSTS[INSERT],
        AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER,
    )


def closing_edits(state: int) -> tuple[Edit, ...]:
    """Return the insertions needed to complete a conversation that ends in this state."""
    return (
        ()
        if state in (START, AFTER_ASSISTANT)
        else (insertion_edit(state), *closing_edits(insertion_edit(state).state))
    )


def min_cost_edits(next_costs: CostVector, symbol: int, state: int) -> tuple[Edit, ...]:
    """Return the leading insertions and the row's own edit that minimize the total remaining cost.

    Ties are broken by edit code. Two insertions return to a state that expects the same role, so a third is
    never optimal.
    """
    scripts, insertions = [], ()
    for _ in range(3):
        scripts += [(*insertions, edit) for edit in candidate_edits(state, symbol)]
        insertions = (*insertions, insertion_edit(state))
        state = insertions[-1].state
    return min(
        scripts,
        key=lambda script: (
            _total_cost(script, next_costs),
            [edit.initial for edit in script],
        ),
    )


def previous_cost_vector(next_costs: CostVector, symbol: int) -> CostVector:
    """Return the cost vector before a row, normalized by subtracting its minimum."""
    costs = [
        _total_cost(min_cost_edits(next_costs, symbol, state), next_costs)
        for state in STATES
    ]
    return tuple(cost - min(costs) for cost in costs)


def _total_cost(script: tuple[Edit, ...], next_costs: CostVector) -> int:
    return sum(edit.cost for edit in script) + next_costs[script[-1].state]


def _reachable_cost_vectors() -> list[CostVector]:
    vectors = [
        tuple(sum(edit.cost for edit in closing_edits(state)) for state in STATES)
    ]
    for vector in vectors:
        vectors += sorted(
            {previous_cost_vector(vector, symbol) for symbol in SYMBOLS} - set(vectors)
        )
    return vectors


COST_VECTORS = _reachable_cost_vectors()
END_VECTOR_INDEX = 0

# Lookup tables keyed by the index of the cost vector after a row and by the row's symbol. They give the index
# of the vector before the row, and the optimal edits from each preceding state.
PREVIOUS_VECTOR_INDEX = [
    [COST_VECTORS.index(previous_cost_vector(next_costs, symbol)) for symbol in SYMBOLS]
    for next_costs in COST_VECTORS
]
OPTIMAL_EDITS = [
    [
        [min_cost_edits(next_costs, symbol, state) for state in STATES]
        for symbol in SYMBOLS
    ]
    for next_costs in COST_VECTORS
]


def trace_edits(
    symbols: list[int], state: int, vector_index: int, is_last_chunk: bool
) -> list[tuple[Edit, ...]]:
    """Return each row's edits for a chunk that starts in `state` and is followed by cost vector `vector_index`.

    The last chunk of a conversation also gets the closing insertions.
    """
    choices, scripts = [], []
    for symbol in reversed(symbols):
        choices.append(OPTIMAL_EDITS[vector_index][symbol])
        vector_index = PREVIOUS_VECTOR_INDEX[vector_index][symbol]
    for edits_by_state in reversed(choices):
        scripts.append(edits_by_state[state])
        state = scripts[-1][-1].state
    if is_last_chunk:
        scripts[-1] += closing_edits(state)
    return scripts

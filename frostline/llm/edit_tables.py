"""Minimum-cost edits that make a conversation's roles alternate, using Four Russians block tables.

A conversation is valid if it is empty, or an optional system turn followed by user/assistant pairs.
A four-state automaton recognises this. The dynamic program runs from the last row to the first and
tracks, for each state, the cost of repairing the remaining rows. After subtracting the minimum,
only a few dozen such cost vectors exist, because two insertions lead from any state to one as good
as any other. The transition for every vector and every block of a few rows can therefore be
precomputed (Arlazarov et al., 1970), leaving one lookup per block.

Edits are recovered by a traceback that expands each block into its rows. It visits rows in
conversation order with the exact remaining cost known, so greedily choosing the smallest edit code
that preserves the optimum gives the lexicographically smallest minimum-cost script.

Rows are encoded as two strings with one character per row: ``roles`` and ``faults``.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

SYSTEM, USER, ASSISTANT, OTHER = "suax"
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
DELETE, INSERT, KEEP, REROLE = "DIKR"

START, _INSTRUCTED, _ASKED, _ANSWERED = STATES = range(4)
# Id of the cost vector after a conversation's last row.
END = 0

# The expected role and next state for each state.
_EXPECTED_TRANSITIONS = (
    (USER, _ASKED),
    (USER, _ASKED),
    (ASSISTANT, _ANSWERED),
    (USER, _ASKED),
)
# Input alphabet of the dynamic program: padding, a row that must be deleted, and usable rows.
_NO_ROW, _UNUSABLE = 0, 1
_SYMBOLS = [
    None,
    (OTHER, BLANK),
    *(
        (role, fault)
        for role in (SYSTEM, USER, ASSISTANT, OTHER)
        for fault in (SOUND, TRUNCATED)
    ),
]
_SYMBOL_IDS = {symbol: symbol_id for symbol_id, symbol in enumerate(_SYMBOLS)}
_MAX_ENTRIES = 1 << 23

_CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. ``KEEP`` costs 0."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditScript(NamedTuple):
    """A sequence of edits, with the role of each output turn, the total cost and the final state."""

    edits: str
    roles: str
    cost: int
    state: int


@dataclass(frozen=True)
class BlockTables:
    """Precomputed transitions between the normalised cost ``vectors``. Given a block's ``code`` and
    the id ``v`` of the vector after it, ``ahead[v, code]`` is the id of the vector before it and
    ``rise[v, code]`` is the increase in minimum cost.

    ``row_ahead`` is ``ahead`` for a single row, and ``moves[v][symbol][state]`` holds its edits.
    """

    block: int
    vectors: list[_CostVector]
    ahead: np.ndarray
    rise: np.ndarray
    row_ahead: list[list[int]]
    moves: list[list[list[EditScript]]]
    endings: list[EditScript]

    @classmethod
    def build(cls, costs: EditCosts = EditCosts(), block: int = 4) -> "BlockTables":
        """Build the tables for blocks of ``block`` rows, covering every reachable cost vector."""
        if min(*astuple(costs), block) < 1:
            raise ValueError("all costs and the length of a block must be positive")
        accepting = {
            state: [EditScript("", "", 0, state)] for state in (START, _ANSWERED)
        }
        endings = [
            _find_min_cost_script(state, accepting, (0,) * len(STATES), costs)[1]
            for state in STATES
        ]
        vectors = [tuple(ending.cost for ending in endings)]
        vector_ids = {vectors[END]: END}
        row_transitions = []
        row_deltas = []
        moves = []
        for suffix_costs in vectors:
            if len(vectors) * len(_SYMBOLS) ** block > _MAX_ENTRIES:
                raise ValueError(
                    "the tables would be too large; take smaller costs or blocks"
                )
            totals, scripts = zip(
                *(_step_backward(symbol, suffix_costs, costs) for symbol in _SYMBOLS)
            )
            normalised = [
                tuple(cost - min(total) for cost in total) for total in totals
            ]
            for vector in normalised:
                if vector_ids.setdefault(vector, len(vectors)) == len(vectors):
                    vectors.append(vector)
            row_transitions.append([vector_ids[vector] for vector in normalised])
            row_deltas.append([min(total) for total in totals])
            moves.append(list(scripts))

        # A block's last row is processed first and is the most significant digit of its code.
        step_transitions = np.array(row_transitions, np.int32)
        step_deltas = np.array(row_deltas, np.int32)
        transitions, deltas = step_transitions, step_deltas
        for _ in range(block - 1):
            deltas = (deltas[:, :, None] + step_deltas[transitions]).reshape(
                len(vectors), -1
            )
            transitions = step_transitions[transitions].reshape(len(vectors), -1)
        transitions, deltas = (
            table.astype(np.min_scalar_type(table.max()))
            for table in (transitions, deltas)
        )
        return cls(
            block,
            vectors,
            transitions,
            deltas,
            row_transitions,
            _intern_scripts(moves),
            endings,
        )

    def vectors_ahead(self, roles: str, faults: str) -> np.ndarray:
        """Map each possible cost vector id after these rows to the vector id before them."""
        vector_ids = np.arange(len(self.vectors))
        for code, _ in self._blocks(roles, faults):
            vector_ids = self.ahead[vector_ids, code]
        return vector_ids

    def trace(
        self, roles: str, faults: str, state: int = START, behind: int | None = None
    ) -> EditScript:
        """Return the minimum-cost edit script for these rows, starting from ``state``.

        ``behind`` is the cost vector id of the following rows, or None at the conversation's end.
        """
        vector_id = behind or END
        cost = 0
        visited_blocks = []
        for code, symbols in self._blocks(roles, faults):
            visited_blocks.append((vector_id, symbols))
            cost += self.rise.item(vector_id, code)
            vector_id = self.ahead.item(vector_id, code)
        cost += self.vectors[vector_id][state]

        path = []
        for vector_id, symbols in reversed(visited_blocks):
            row_moves = []
            for symbol in symbols:
                row_moves.append(self.moves[vector_id][symbol])
                vector_id = self.row_ahead[vector_id][symbol]
            for moves_by_state in reversed(row_moves):
                path.append(moves_by_state[state])
                state = path[-1].state
        if behind is None:
            path.append(self.endings[state])
            state = path[-1].state
        else:
            cost -= self.vectors[behind][state]
        return EditScript(
            "".join(m.edits for m in path), "".join(m.roles for m in path), cost, state
        )

    def _blocks(self, roles: str, faults: str) -> Iterator[tuple[int, list[int]]]:
        """Yield the code and symbols of each block, from the last row to the first."""
        symbols = [
            _SYMBOL_IDS.get(row, _UNUSABLE) for row in zip(roles, faults, strict=True)
        ][::-1]
        symbols += [_NO_ROW] * (-len(symbols) % self.block)
        for start in range(0, len(symbols), self.block):
            code = 0
            block_symbols = symbols[start : start + self.block]
            for symbol in block_symbols:
                code = code * len(_SYMBOLS) + symbol
            yield code, block_symbols


def _step_backward(
    row: tuple[str, str] | None, behind: _CostVector, costs: EditCosts
) -> tuple[_CostVector, list[EditScript]]:
    """Run one dynamic programming step, returning each state's cost before the row and its edits."""
    if row is None:
        return behind, [EditScript("", "", 0, state) for state in STATES]
    edits_by_state = {
        state: list(_iter_candidate_edits(*row, state, costs)) for state in STATES
    }
    totals, scripts = zip(
        *(
            _find_min_cost_script(state, edits_by_state, behind, costs)
            for state in STATES
        )
    )
    return totals, list(scripts)


def _iter_candidate_edits(
    role: str, fault: str, state: int, costs: EditCosts
) -> Iterator[EditScript]:
    """Yield the edits allowed for one row in the given state."""
    yield EditScript(DELETE, "", costs.delete, state)
    if fault not in (SOUND, TRUNCATED):
        return
    penalty = costs.truncated if fault == TRUNCATED else 0
    expected_role, next_state = _EXPECTED_TRANSITIONS[state]
    if role == expected_role:
        yield EditScript(KEEP, role, penalty, next_state)
    else:
        yield EditScript(REROLE, expected_role, costs.rerole + penalty, next_state)
    if (role, state) == (SYSTEM, START):
        yield EditScript(KEEP, role, penalty, _INSTRUCTED)


def _find_min_cost_script(
    state: int,
    edits_by_state: dict[int, list[EditScript]],
    behind: _CostVector,
    costs: EditCosts,
) -> tuple[int, EditScript]:
    """Find the best script from ``state``: zero or more insertions, then one candidate edit.

    Returns the total cost, including the remaining cost from ``behind``, and the script.
    """
    candidates, inserted_roles = [], ""
    for num_inserts in range(len(STATES)):
        for edits, roles, cost, next_state in edits_by_state.get(state, ()):
            script = EditScript(
                INSERT * num_inserts + edits,
                inserted_roles + roles,
                costs.insert * num_inserts + cost,
                next_state,
            )
            candidates.append((script.cost + behind[next_state], script))
        role, state = _EXPECTED_TRANSITIONS[state]
        inserted_roles += role
    return min(candidates)


def _intern_scripts(
    moves: list[list[list[EditScript]]],
) -> list[list[list[EditScript]]]:
    """Return ``moves`` with equal scripts sharing one object, to reduce the pickled size."""
    cache: dict[EditScript, EditScript] = {}
    return [
        [[cache.setdefault(s, s) for s in states] for states in symbols]
        for symbols in moves
    ]

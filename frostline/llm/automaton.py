"""An Aho-Corasick automaton (1975) over integer symbols, stored in flat arrays.

With words as symbols, a ten-word pattern needs at most ten states of 20 bytes each. States are
numbered in breadth-first order, so the trie and its failure links can be built a whole level at a
time, and the transition function needs only the sorted edge list.
"""

from typing import NamedTuple

import numpy as np

# Sentinel symbol that appears in no pattern and resets the automaton to the root.
SEPARATOR = -1
ROOT = 0

_SYMBOLS_PER_LANE = 128


class Automaton(NamedTuple):
    """``edges[s - 1]`` encodes the edge into state ``s`` as ``parent * alphabet + symbol``.

    ``fail[s]`` is the state for the longest proper suffix of ``s`` that is a pattern prefix.
    ``match[s]`` is the state for its longest suffix that is a full pattern, or the root if none.
    """

    alphabet: int
    edges: np.ndarray
    depth: np.ndarray
    fail: np.ndarray
    match: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["Automaton", np.ndarray]:
        """Build an automaton from the non-empty patterns ``symbols[start:start + length]``.
        Return it along with the terminal state of each pattern."""
        alphabet_size = int(symbols.max(initial=0)) + 1
        end_states = np.zeros(len(starts), np.int64)
        levels = []
        level_offsets = [0, 1]
        for pos in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > pos)
            keys = end_states[active] * alphabet_size + symbols[starts[active] + pos]
            level, children = np.unique(keys, return_inverse=True)
            end_states[active] = level_offsets[-1] + children
            levels.append(level)
            level_offsets.append(level_offsets[-1] + len(level))

        edges = np.concatenate([*levels, [np.iinfo(np.int64).max]])
        depth = np.repeat(
            np.arange(len(levels) + 1, dtype=np.int32), np.diff(level_offsets)
        )
        automaton = cls(
            alphabet_size, edges, depth, np.zeros_like(depth), np.zeros_like(depth)
        )
        fail, match = automaton.fail, automaton.match
        match[end_states] = end_states
        for level, level_start in zip(levels[1:], level_offsets[2:]):
            states = slice(level_start, level_start + len(level))
            fail[states] = automaton.step(
                fail[level // alphabet_size], level % alphabet_size
            )
            match[states] = np.where(
                match[states] != ROOT, match[states], match[fail[states]]
            )
        return automaton, end_states

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(symbols != SEPARATOR)
        states = states[pending]
        while len(pending):
            keys = states.astype(np.int64) * self.alphabet + symbols[pending]
            edge_idx = np.searchsorted(self.edges, keys)
            has_edge = self.edges[edge_idx] == keys
            next_states[pending[has_edge]] = edge_idx[has_edge] + 1
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self.fail[states[needs_fallback]]
        return next_states

    def scan(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where a match ends and the state of the longest match at each.

        The input is split into lanes that advance in lockstep. A state depends on at most as many
        symbols as the longest pattern, so lanes overlap by that length to avoid missing matches.
        """
        overlap = int(self.depth[-1])
        width = max(_SYMBOLS_PER_LANE, 8 * overlap)
        num_lanes = -(-len(symbols) // width)
        padded = np.full(overlap + num_lanes * width, SEPARATOR, np.int32)
        padded[overlap : overlap + len(symbols)] = symbols
        visited = np.zeros((overlap + width + 1, num_lanes), np.int32)
        for pos in range(overlap + width):
            visited[pos + 1] = self.step(visited[pos], padded[pos::width][:num_lanes])
        matches = self.match[visited[overlap + 1 :].T.ravel()]
        positions = np.flatnonzero(matches)
        return positions, matches[positions]

    def with_suffixes(
        self, tags: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand tagged matches to include shorter patterns that end at the same position."""
        matches = [(tags, states)]
        while len(states):
            suffix_states = self.match[self.fail[states]]
            tags = tags[suffix_states != ROOT]
            states = suffix_states[suffix_states != ROOT]
            matches.append((tags, states))
        return tuple(map(np.concatenate, zip(*matches)))

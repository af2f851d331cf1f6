"""A suffix automaton over tokenized passages, stored as flat arrays that are cheap to broadcast."""

from itertools import chain
from typing import NamedTuple

import numpy as np

from tendershare.llm.arrays import lengths_to_offsets, parent_indices

# Inserted between passages so that no match crosses a passage boundary.
_SEPARATOR = 2**31 - 1
# The symbol for out-of-vocabulary words.
UNKNOWN_TOKEN = _SEPARATOR - 1
_NO_EDGES: dict[int, int] = {}


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every substring of the indexed passages. State 0 is the initial state.

    ``edges`` holds ``state << 32 | symbol`` in ascending order, and ``targets`` each edge's target state. Per state,
    ``longest`` is the length of its longest string, ``link`` its suffix link (to the longest suffix in a different
    state), and ``first_end`` the end position of its strings' first occurrence in the passages.
    """

    edges: np.ndarray
    targets: np.ndarray
    longest: np.ndarray
    link: np.ndarray
    first_end: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, offsets: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985), with at most two states and three edges per symbol.

        State ``n`` represents the prefix of length ``n``; clones are numbered after those. Most states have one edge,
        so each state's first edge is stored in ``label`` and ``target``, and only extra edges in a dictionary.
        """
        text = np.insert(symbols, offsets[1:], _SEPARATOR).tolist()
        size = len(text) + 1
        label = [*text, _SEPARATOR]
        target = list(range(1, size + 1))
        extra_edges = [_NO_EDGES] * size
        longest = list(range(size))
        link = [-1] * size
        origin = list(range(size))
        for new_state, symbol in enumerate(text, 1):
            state = link[new_state - 1]
            while state >= 0 and not (
                next_state := (
                    target[state]
                    if label[state] == symbol
                    else extra_edges[state].get(symbol)
                )
            ):
                if extra_edges[state]:
                    extra_edges[state][symbol] = new_state
                else:
                    extra_edges[state] = {symbol: new_state}
                state = link[state]
            if state < 0 or longest[next_state] == longest[state] + 1:
                link[new_state] = 0 if state < 0 else next_state
                continue
            clone = len(link)
            label.append(label[next_state])
            target.append(target[next_state])
            extra_edges.append(
                extra_edges[next_state] and extra_edges[next_state].copy()
            )
            longest.append(longest[state] + 1)
            origin.append(origin[next_state])
            link.append(link[next_state])
            link[next_state] = link[new_state] = clone
            while state >= 0:
                edges, key = (
                    (target, state)
                    if label[state] == symbol
                    else (extra_edges[state], symbol)
                )
                if edges[key] != next_state:
                    break
                edges[key], state = clone, link[state]

        sources = np.append(
            np.arange(len(link)),
            parent_indices(lengths_to_offsets(list(map(len, extra_edges)))),
        )
        extra_edges = list(filter(None, extra_edges))
        edges = sources << 32 | np.fromiter(chain(label, *extra_edges), np.int64)
        targets = np.fromiter(chain(target, *map(dict.values, extra_edges)), np.int32)
        order = np.argsort(edges)
        prefix_ends = np.append(-1, np.insert(np.arange(symbols.size), offsets[1:], -1))
        state_arrays = (
            np.array(values, np.int32)
            for values in (longest, link, prefix_ends[origin])
        )
        return cls(
            np.append(edges[order], np.iinfo(np.int64).max),
            targets[order],
            *state_arrays,
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each position of the query passages.

        Matching is vectorized across passages, advancing each by one word per step.
        """
        lengths, states = np.zeros((2, symbols.size), np.int64)
        positions, ends = offsets[:-1], offsets[1:]
        length, state = np.zeros((2, positions.size), np.int64)
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            length = length[is_active]
            state = state[is_active]
            pending = np.arange(positions.size)
            while pending.size:
                edge_keys = state[pending] << 32 | symbols[positions[pending]]
                edge_indices = self.edges.searchsorted(edge_keys)
                has_edge = self.edges[edge_indices] == edge_keys
                state[pending[has_edge]] = self.targets[edge_indices[has_edge]]
                length[pending[has_edge]] += 1
                pending = pending[~has_edge & (state[pending] > 0)]
                state[pending] = self.link[state[pending]]
                length[pending] = self.longest[state[pending]]
            lengths[positions], states[positions] = length, state
            positions = positions + 1
        return lengths, states

    def first_occurrences(
        self, symbols: np.ndarray, offsets: np.ndarray, width: int
    ) -> np.ndarray:
        """Return where the ``width``-symbol window at each position first starts in the indexed passages, or -1."""
        lengths, states = self.matching_statistics(symbols, offsets)
        # The last ``width`` symbols of a longer match may belong to a suffix-link ancestor and occur earlier.
        ancestor = np.where(
            (self.link >= 0) & (self.longest[self.link] >= width),
            self.link,
            np.arange(self.link.size),
        )
        while (ancestor != ancestor[ancestor]).any():
            ancestor = ancestor[ancestor]
        ends = np.flatnonzero(lengths >= width)
        first_starts = np.full(symbols.size, -1)
        first_starts[ends - width + 1] = (
            self.first_end[ancestor[states[ends]]] - width + 1
        )
        return first_starts

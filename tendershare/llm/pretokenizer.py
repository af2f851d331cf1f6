r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Texts are split into pieces (pre-tokens) equivalent to the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small finite-state machine consumes character classes. Each class defines a state transition function. Function
composition is associative, so a parallel prefix scan computes the state at every position in a few vectorized steps.
The previous, current and next states then determine whether a piece begins at each position.
"""

from collections.abc import Sequence
from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa

from tendershare.llm.arrays import binary_array
from tendershare.llm.characters import (
    character_offsets,
    code_points,
    letters,
    numbers,
    white_space,
)

# EDGE separates texts. SHORT_ENDING (s, t, m, d) completes a contraction; R_OR_V needs a following "e", and L an "l".
Kind = IntEnum(
    "Kind",
    "EDGE OTHER SPACE BLANK NUMBER APOSTROPHE LETTER SHORT_ENDING R_OR_V E L",
    start=0,
)
# QUOTE is an apostrophe at the start of a piece, which may begin a contraction.
State = IntEnum(
    "State",
    "EDGE OTHER SPACE BLANK NUMBER QUOTE WORD NEEDS_E NEEDS_L CONTRACTION",
    start=0,
)

_SPECIAL_CHARACTER_KINDS = {
    " ": Kind.SPACE,
    "'": Kind.APOSTROPHE,
    "stmd": Kind.SHORT_ENDING,
    "rv": Kind.R_OR_V,
    "e": Kind.E,
    "l": Kind.L,
}
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Kind.SHORT_ENDING): State.CONTRACTION,
    (State.QUOTE, Kind.R_OR_V): State.NEEDS_E,
    (State.QUOTE, Kind.L): State.NEEDS_L,
    (State.NEEDS_E, Kind.E): State.CONTRACTION,
    (State.NEEDS_L, Kind.L): State.CONTRACTION,
}


def _next_state(state: State, kind: Kind) -> State:
    if kind >= Kind.LETTER:
        return _CONTRACTION_TRANSITIONS.get((state, kind), State.WORD)
    if kind == Kind.APOSTROPHE:
        return (
            State.OTHER
            if state in (State.OTHER, State.QUOTE, State.SPACE)
            else State.QUOTE
        )
    return State[kind.name]


def _begins_piece(prev_state: State, state: State, next_state: State) -> bool:
    whitespace = (State.SPACE, State.BLANK)
    pending = (State.NEEDS_E, State.NEEDS_L)
    if state in whitespace:
        return prev_state not in whitespace or next_state not in (
            *whitespace,
            State.EDGE,
        )
    if prev_state == State.SPACE or state == State.CONTRACTION:
        return False
    if state in pending:
        return next_state != State.CONTRACTION
    predecessors = {
        State.WORD: (State.WORD, *pending),
        State.OTHER: (State.OTHER, State.QUOTE),
        State.NUMBER: (state,),
    }
    return prev_state not in predecessors.get(state, ())


class Pretokenizer:
    """Table-driven state machine. Transition functions have integer IDs; the first IDs match the ``Kind`` values."""

    def __init__(self) -> None:
        kinds = np.select(
            [letters(), numbers(), white_space()],
            [Kind.LETTER, Kind.NUMBER, Kind.BLANK],
            Kind.OTHER,
        )
        self._kinds = kinds.astype(np.uint8)
        for chars, kind in _SPECIAL_CHARACTER_KINDS.items():
            self._kinds[list(map(ord, chars))] = kind
        self._edge = int(Kind.EDGE)

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = [
            tuple(_next_state(state, kind) for state in State) for kind in Kind
        ]
        while missing := {
            compose(*pair) for pair in product(functions, repeat=2)
        }.difference(functions):
            functions += sorted(missing)
        self._composed = np.array(
            [[functions.index(compose(f, g)) for g in functions] for f in functions],
            np.uint8,
        )
        self._depends_on_start = np.array(
            [len(set(function)) > 1 for function in functions]
        )
        self._state_after = np.array(
            [function[State.EDGE] for function in functions], np.uint16
        )
        is_start = [_begins_piece(*states) for states in product(State, repeat=3)]
        self._begins = np.array(is_start).reshape(len(State), len(State), len(State))

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return an array of all UTF-8 encoded pieces, and each text's offsets into that array."""
        codepoints, offsets = code_points(texts)
        states = self._scan(
            np.insert(self._kinds.take(codepoints), offsets, self._edge)
        )
        n_states = len(self._begins)
        is_start = self._begins.take(
            (states[:-2] * n_states + states[1:-1]) * n_states + states[2:]
        )
        starts = np.flatnonzero(is_start[states[1:-1] != self._edge])
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        byte_offsets = character_offsets(data)[np.append(starts, codepoints.size)]
        return binary_array(data, byte_offsets), np.searchsorted(starts, offsets)

    def _scan(self, function_ids: np.ndarray) -> np.ndarray:
        """Compute the state after each position, skipping positions once they no longer depend on earlier input."""
        active = np.flatnonzero(self._depends_on_start.take(function_ids))
        stride = 1
        while active.size:
            function_ids[active] = composed = self._composed[
                function_ids[active - stride], function_ids[active]
            ]
            active = active[self._depends_on_start.take(composed)]
            stride = 2 * stride
        return self._state_after.take(function_ids)

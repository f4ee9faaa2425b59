r"""Pre-tokenise texts into pieces for byte-level BPE without using a regular expression.

The pieces are equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Code points are classified using a lookup table and two characters of lookahead. A finite-state
machine over these classes finds the piece boundaries. Each class defines a transition function, and
composition is associative, so a prefix scan computes all states in a few array operations.
"""

from __future__ import annotations

import numpy as np

from meterlink.llm.arrays import RaggedArray
from meterlink.llm.text import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    WHITE_SPACE,
    character_classes,
    character_starts,
    decode_code_points,
)

# Classes that require lookahead: a space or other whitespace before a non-whitespace character,
# and an apostrophe before a one- or two-letter contraction suffix.
_LEADING_SPACE, _LAST_WHITE_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)
_NUM_CLASSES = 8
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# States 0-3 represent a run of the character class with the same id.
_BETWEEN, _AFTER_SPACE, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_NUM_STATES = 8


class Pretokenizer:
    """Table-driven state machine. Transition functions have ids, so composition is a lookup."""

    def __init__(self) -> None:
        self._classes = character_classes()
        table = [
            [_transition(state, char_class) for state in range(_NUM_STATES)]
            for char_class in range(_NUM_CLASSES)
        ]
        # A second set of classes handles the first character of a text, ignoring the previous state.
        table = np.array(
            table + [[row[_BETWEEN]] * _NUM_STATES for row in table], np.uint8
        )
        self._begins_piece = table[:, :, 1].astype(bool)

        transitions = [tuple(row) for row in table[:, :, 0].tolist()]
        function_ids = _transition_closure(transitions)
        self._function_of_class = np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        )
        self._composed = np.array(
            [
                [
                    function_ids[_compose_transitions(first, second)]
                    for second in function_ids
                ]
                for first in function_ids
            ],
            np.uint8,
        )
        self._final_state = np.array(
            [function[_BETWEEN] for function in function_ids], np.uint8
        )

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the pieces of UTF-8 texts as zero-copy slices, and each text's first piece index."""
        classes = self._classify(decode_code_points(texts))
        prefixes = _prefix_scan(self._function_of_class[classes], self._composed)
        previous_states = np.roll(self._final_state[prefixes], 1)
        starts = character_starts(texts.values)[
            self._begins_piece[classes, previous_states]
        ]
        pieces = RaggedArray(texts.values, np.append(starts, len(texts.values)))
        return pieces, np.searchsorted(starts, texts.offsets)

    def _classify(self, code_points: RaggedArray) -> np.ndarray:
        non_empty = code_points.lengths > 0
        first_indices = code_points.offsets[:-1][non_empty]
        last_indices = code_points.offsets[1:][non_empty] - 1

        def shift_left(values: np.ndarray, fill_value: int) -> np.ndarray:
            shifted = np.roll(values, -1)
            shifted[last_indices] = fill_value
            return shifted

        classes = self._classes[code_points.values]
        is_last_whitespace = (classes == WHITE_SPACE) & (
            shift_left(classes, WHITE_SPACE) != WHITE_SPACE
        )
        classes[is_last_whitespace] = _LAST_WHITE_SPACE
        classes[is_last_whitespace & (code_points.values == SPACE)] = _LEADING_SPACE

        apostrophes = np.flatnonzero(code_points.values == ord("'"))
        next_code_points = shift_left(code_points.values, 0)
        lookahead = np.stack(
            [
                next_code_points[apostrophes],
                shift_left(next_code_points, 0)[apostrophes],
            ],
            axis=1,
        )
        for suffix in _CONTRACTIONS:
            matches_suffix = (lookahead[:, : len(suffix)] == list(suffix.encode())).all(
                axis=1
            )
            char_class = _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
            classes[apostrophes[matches_suffix]] = char_class
        classes[first_indices] += _NUM_CLASSES
        return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a character of this class starts a new piece."""
    if char_class == LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return _BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO, False
    if char_class in (_LEADING_SPACE, _LAST_WHITE_SPACE):
        return _AFTER_SPACE if char_class == _LEADING_SPACE else _BETWEEN, True
    if char_class in (_SHORT_CONTRACTION, _LONG_CONTRACTION):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return _ONE_TO_GO if char_class == _SHORT_CONTRACTION else _TWO_TO_GO, True
    continues_piece = (
        state == char_class
        or state == _AFTER_SPACE
        and char_class in (LETTER, NUMBER, OTHER)
    )
    return char_class, not continues_piece


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _transition_closure(
    transitions: list[tuple[int, ...]],
) -> dict[tuple[int, ...], int]:
    """Assign an id to every function in the closure of the transitions under composition."""
    function_ids, pending = {}, list(transitions)
    while pending:
        if (function := pending.pop()) not in function_ids:
            function_ids[function] = len(function_ids)
            pending += [
                _compose_transitions(function, transition) for transition in transitions
            ]
    return function_ids


def _prefix_scan(items: np.ndarray, op_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan in O(n) work, given an associative operator's lookup table."""
    if len(items) < 2:
        return items
    pair_prefixes = _prefix_scan(op_table[items[:-1:2], items[1::2]], op_table)
    prefixes = items.copy()
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = op_table[pair_prefixes[: (len(items) - 1) // 2], items[2::2]]
    return prefixes

"""Token counting for byte-level BPE, using two deterministic transducers instead of materializing tokens.

The pre-tokenizer reads character classes and emits the boundaries of the split pattern. It has only nine states, so
each chunk of text can be run from all of them at once. This yields a state map per chunk, and a prefix scan composes
the maps to find each chunk's actual start state. The merge transducer reads the bytes of one pre-token, and each
transition emits the number of tokens it finalizes. It resets at every boundary, so pre-tokens can run in parallel.
"""

import math
from collections.abc import Sequence
from enum import IntEnum
from functools import lru_cache

import numpy as np

# Character classes of the split pattern. Letters in the contractions 's 't 'm 'd, 're 've and 'll get separate classes.
CharClass = IntEnum(
    "CharClass", "END BLANK SPACE APOSTROPHE OTHER NUMBER LETTER STMD RV E L", start=0
)
_State = IntEnum(
    "_State",
    "START LETTERS NUMBERS OTHERS BLANK SPACE APOSTROPHE AFTER_RV AFTER_L",
    start=0,
)
_CUT_HERE, _CUT_EARLIER = 1, 2

CHUNK_CHARS = 32


def _split_step(state: _State, char: CharClass) -> tuple[_State, int]:
    """Return the next state and flags for whether a pre-token starts at this character, the previous one, or both."""
    is_letter = char >= CharClass.LETTER
    entry_state = {
        CharClass.END: _State.START,
        CharClass.BLANK: _State.BLANK,
        CharClass.SPACE: _State.SPACE,
        CharClass.APOSTROPHE: _State.APOSTROPHE,
        CharClass.OTHER: _State.OTHERS,
        CharClass.NUMBER: _State.NUMBERS,
    }.get(char, _State.LETTERS)
    continuation_state = (
        _State.OTHERS if entry_state == _State.APOSTROPHE else entry_state
    )
    match state:
        case _State.BLANK | _State.SPACE if char in (CharClass.BLANK, CharClass.SPACE):
            return entry_state, 0
        case _State.BLANK if char != CharClass.END:
            return continuation_state, _CUT_EARLIER
        case _State.SPACE if char != CharClass.END:
            return entry_state, _CUT_EARLIER | _CUT_HERE
        case _State.APOSTROPHE if char in (CharClass.STMD, CharClass.RV, CharClass.L):
            return {
                CharClass.STMD: _State.START,
                CharClass.RV: _State.AFTER_RV,
                CharClass.L: _State.AFTER_L,
            }[char], 0
        case _State.APOSTROPHE:
            return _split_step(_State.OTHERS, char)
        case _State.AFTER_RV | _State.AFTER_L:
            if char == (CharClass.E if state == _State.AFTER_RV else CharClass.L):
                return _State.START, 0
            return entry_state, _CUT_EARLIER | (0 if is_letter else _CUT_HERE)
    return (
        (state, 0)
        if state == continuation_state != _State.START
        else (entry_state, _CUT_HERE)
    )


_SPLIT_NEXT, _SPLIT_CUTS = np.array(
    [_split_step(state, char) for char in CharClass for state in _State], np.uint8
).T


def find_pretoken_starts(char_classes: np.ndarray) -> np.ndarray:
    """Return the start position of each pre-token in a sequence of :class:`CharClass` values."""
    padded = np.append(
        char_classes, np.zeros(-len(char_classes) % CHUNK_CHARS, np.uint8)
    )
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK_CHARS).T) * np.uint8(
        len(_State)
    )
    state_maps = np.arange(len(_State), dtype=np.uint8)[:, None]
    for column in columns:
        state_maps = _SPLIT_NEXT.take(state_maps + column)
    states = compute_chunk_start_states(
        np.ascontiguousarray(state_maps.T), _State.START
    )
    boundaries = np.empty_like(columns)
    for step, column in enumerate(columns):
        boundaries[step], states = _SPLIT_CUTS.take(states + column), _SPLIT_NEXT.take(
            states + column
        )
    boundaries = boundaries.T.ravel()
    boundaries[:-1] |= boundaries[1:] // _CUT_EARLIER
    return np.flatnonzero(boundaries[: len(char_classes)] & _CUT_HERE)


def compute_chunk_start_states(
    state_maps: np.ndarray, initial_state: int
) -> np.ndarray:
    """Compute the start state of each chunk with a work-efficient prefix scan.

    ``state_maps[chunk, state]`` is the chunk's end state when it starts in ``state``. The up-sweep composes adjacent
    maps pairwise, and the down-sweep propagates each pair's start state to both halves.
    """
    states = np.full(len(state_maps), initial_state, state_maps.dtype)
    if len(state_maps) > 1:
        n_pairs = len(state_maps) // 2
        left_maps = state_maps[::2]
        composed = np.concatenate(
            [
                np.take_along_axis(state_maps[1::2], left_maps[:n_pairs], axis=1),
                left_maps[n_pairs:],
            ]
        )
        states[::2] = compute_chunk_start_states(composed, initial_state)
        states[1::2] = left_maps[np.arange(n_pairs), states[::2][:n_pairs]]
    return states


class MergeTransducer:
    """Counts the BPE tokens in each pre-token, given a list of ``merges`` in priority order.

    A state represents the bytes read since the last token boundary that further input cannot change. The state space
    is finite but far larger than any corpus visits, so transitions are compiled lazily and cached. To bound memory,
    :meth:`count` clears the cache when it holds more than ``max_states`` states.

    Compilation relies on a property of BPE: a token sequence is the encoding of its bytes if and only if the same is
    true of every adjacent pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    # Below this many active pre-tokens, a scalar loop is faster than vectorized steps.
    _FEW_PIECES = 16

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_states: int = 500_000
    ):
        self._max_states = max_states
        token_ranks = {
            left + right: rank
            for rank, (left, right) in reversed(list(enumerate(merges)))
        }
        self._merges: dict[bytes, tuple[int, bytes, bytes]] = {}
        for rank, (left, right) in enumerate(merges):
            if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) > rank:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} comes before the merges of its parts"
                )
            # A merge is unreachable if earlier merges never leave its parts adjacent.
            if all(
                len(part) == 1 or part in self._merges for part in (left, right)
            ) and self._stay_apart(left, right):
                self._merges[left + right] = rank, left, right
        self._prefixes = {
            token[:length] for token in self._merges for length in range(len(token))
        }
        self._stay_apart = lru_cache(maxsize=1 << 17)(self._stay_apart)
        self._forget()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token in ``data``, as delimited by ``offsets``."""
        if len(self._pending) > self._max_states:
            self._forget()
        counts = np.zeros(len(offsets) - 1, np.int64)
        states = np.zeros(len(offsets) - 1, np.int32)
        lengths, step = np.diff(offsets), 0
        active = np.flatnonzero(lengths)
        while len(active) >= self._FEW_PIECES:
            edges = self._edges_of(states[active], data[offsets[active] + step])
            states[active], step = self._target[edges] - 1, step + 1
            counts[active] += self._emitted[edges]
            active = active[lengths[active] > step]
        for index in active:
            state, emitted = int(states[index]), 0
            for byte in data[offsets[index] + step : offsets[index + 1]].tobytes():
                edge = self._edge_of(state, byte)
                state = self._target.item(edge) - 1
                emitted = emitted + self._emitted.item(edge)
            states[index] = state
            counts[index] += emitted
        return counts + self._at_end[states]

    def _forget(self) -> None:
        """Clear the transition cache, keeping only the start state.

        For each state, a byte's high nibble selects a row of 16 edges and its low nibble selects the edge. Row 0 stays
        empty and targets are stored offset by one, so a target of 0 means "not compiled yet".
        """
        self._numbers, self._pending, self._last_lengths = {b"": 0}, [b""], [b"\0"]
        self._at_end, self._rows, self._n_rows = (
            np.zeros(1, np.int16),
            np.zeros(16, np.int32),
            1,
        )
        self._target, self._emitted = np.zeros(16, np.int32), np.zeros(16, np.int16)

    def _edges_of(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        cells = states * 16 + (data >> 4)
        columns = data & 15
        edges = self._rows[cells] * 16 + columns
        if (missing := self._target[edges] == 0).any():
            for transition_key in np.unique(
                states[missing].astype(np.int64) * 256 + data[missing]
            ).tolist():
                self._edge_of(*divmod(transition_key, 256))
            edges[missing] = self._rows[cells[missing]] * 16 + columns[missing]
        return edges

    def _edge_of(self, state: int, byte: int) -> int:
        cell = state * 16 + (byte >> 4)
        if not self._rows.item(cell):
            self._rows[cell], self._n_rows = self._n_rows, self._n_rows + 1
            if 16 * self._n_rows > len(self._target):
                self._target, self._emitted = _grow_array(self._target), _grow_array(
                    self._emitted
                )
        edge = self._rows.item(cell) * 16 + (byte & 15)
        if not self._target.item(edge):
            target, self._emitted[edge] = self._compile(state, byte)
            self._target[edge] = target + 1
        return edge

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compute a transition's target state and emitted token count.

        ``last_lengths[i]`` is the length of the last token in the encoding of the first i bytes.
        """
        pending = self._pending[state] + bytes([byte])
        last_lengths = self._last_lengths[state]
        end, start = len(pending), 0
        while start < end - 1 and not (
            pending[start:] in self._merges
            and (
                not start
                or self._stay_apart(
                    pending[start - last_lengths[start] : start], pending[start:]
                )
            )
        ):
            start += 1
        last_lengths += bytes([end - start])

        # A later token can start wherever the remaining bytes are a token prefix. Boundaries shared by all of
        # these candidates are final.
        candidates = {
            start for start in range(end + 1) if pending[start:] in self._prefixes
        }
        while len(candidates) > 1:
            candidates.remove(rightmost := max(candidates))
            candidates.add(rightmost - last_lengths[rightmost])
        boundary = candidates.pop()
        return self._state_of(
            pending[boundary:], None if boundary else last_lengths
        ), _count_tokens_before(last_lengths, boundary)

    def _state_of(self, pending: bytes, last_lengths: bytes | None) -> int:
        """Get or create the state for ``pending``, replaying its bytes if their tokenization is unknown."""
        if (state := self._numbers.get(pending)) is not None:
            return state
        if last_lengths is None:
            edge = self._edge_of(self._state_of(pending[:-1], None), pending[-1])
            return self._target.item(edge) - 1
        state = self._numbers[pending] = len(self._pending)
        self._pending.append(pending)
        self._last_lengths.append(last_lengths)
        if state == len(self._at_end):
            self._at_end, self._rows = _grow_array(self._at_end), _grow_array(
                self._rows
            )
        self._at_end[state] = _count_tokens_before(last_lengths, len(pending))
        return state

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check whether a token pair is the BPE encoding of its bytes by undoing its merges in reverse rank order."""
        rank_limit = math.inf
        while True:
            rank, merge_left, _ = self._merges.get(
                left + right, (rank_limit, None, None)
            )
            if rank < rank_limit and merge_left == left:
                return False
            left_rank, _, left_suffix = self._merges.get(left, (-1, None, None))
            right_rank, right_prefix, _ = self._merges.get(right, (-1, None, None))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True


def _count_tokens_before(last_lengths: bytes, end: int) -> int:
    count = 0
    while end:
        end, count = end - last_lengths[end], count + 1
    return count


def _grow_array(values: np.ndarray) -> np.ndarray:
    resized = np.zeros(2 * len(values), values.dtype)
    resized[: len(values)] = values
    return resized

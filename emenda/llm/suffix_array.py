"""Task-local steps of the repeat search: splitting texts at anchors and scanning each anchor's suffixes.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the substring of a given length with
the smallest hash, so it depends only on the window: equal windows have equal anchors at the same offset. A *segment*
is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_WINDOWS_AT_ONCE = 1 << 15
_POSITION = np.uint64((1 << 24) - 1)


class SegmentArrays(NamedTuple):
    """Segments as parallel arrays: text index, range in the concatenated data, and anchor position and hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


class Segment(NamedTuple):
    """A distinct segment: its bytes, its anchor offset (``lead``) and its number of occurrences in the corpus."""

    data: bytes
    lead: int
    copies: int


class Repeat(NamedTuple):
    """A repeat's extent ``left`` and ``right`` of the anchor's start, and the indices of all segments containing it."""

    left: int
    right: int
    members: set[int]


def split_at_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> SegmentArrays:
    """Split the texts concatenated in ``data`` into segments. Each window of a text belongs to exactly one segment."""
    batches = [(np.empty(0, np.int64),) * 3]
    for start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        hashes = _rolling_hashes(
            data[start : start + _WINDOWS_AT_ONCE + window - 1], anchor
        )
        minimizers = _rolling_minima(
            hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64),
            window - anchor + 1,
        )
        boundaries = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        positions = (minimizers[boundaries] & _POSITION).view(np.int64)
        batches.append(
            (start + boundaries, start + positions, hashes[positions].view(np.int64))
        )
    boundaries, anchors, hashes = map(np.concatenate, zip(*batches))

    starts = np.union1d(boundaries[np.diff(anchors, prepend=-1) != 0], offsets)
    starts, next_starts = starts[:-1], starts[1:]
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(next_starts + window - 1, offsets[rows + 1])
    is_valid = ends - starts >= window
    run_indices = np.searchsorted(boundaries, starts[is_valid], "right") - 1
    return SegmentArrays(
        rows[is_valid],
        starts[is_valid],
        ends[is_valid],
        anchors[run_indices],
        hashes[run_indices],
    )


def find_maximal_repeats(
    segments: Sequence[Segment], min_length: int
) -> Iterator[Repeat]:
    """Yield every maximal repeat of at least ``min_length`` bytes around an anchor.

    A repeat is maximal if extending it in either direction loses an occurrence. The suffixes that start at the anchor
    are sorted, and each node of their LCP interval tree is a right-maximal string. The same scan over the reversed
    preceding bytes then finds each of its left-diverse extensions. Those that are still right-diverse are maximal. The
    end of a segment acts as a unique sentinel that matches nothing.
    """
    suffixes = sorted(
        (segment.data[segment.lead :], segment.data[: segment.lead][::-1], index)
        for index, segment in enumerate(segments)
        for _ in range(min(segment.copies, 2))
    )
    for right, start, end in iter_lcp_intervals([suffix for suffix, _, _ in suffixes]):
        extensions = sorted(
            (reversed_prefix, suffix[right : right + 1], index)
            for suffix, reversed_prefix, index in suffixes[start:end]
            if len(reversed_prefix) + right >= min_length
        )
        for left, low, high in iter_lcp_intervals(
            [reversed_prefix for reversed_prefix, _, _ in extensions]
        ):
            if left + right >= min_length:
                _, next_bytes, members = map(set, zip(*extensions[low:high]))
                if len(next_bytes) > 1 or b"" in next_bytes:
                    yield Repeat(left, right, members)


def iter_lcp_intervals(
    sorted_strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int]]:
    """Yield the longest common prefix (LCP) intervals in post-order, as ``(prefix length, start, end)``."""
    stack = []
    for end, lcp in enumerate(
        [*map(common_prefix, sorted_strings, sorted_strings[1:]), -1], start=1
    ):
        start = end - 1
        while stack and stack[-1][0] > lcp:
            depth, start = stack.pop()
            yield depth, start, end
        if not stack or stack[-1][0] < lcp:
            stack.append((lcp, start))


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` symbols starting at each position, using prefix doubling."""
    width = data.itemsize
    span = 8 // width if length * width >= 8 else 1
    hashes = np.ndarray(
        len(data) - span + 1, f"<u{span * width}", data, strides=width
    ).astype(np.uint64)
    while step := min(span, length - span):
        hashes = _mix_hash_bits(hashes[:-step]) + hashes[step:]
        span = span + step
    return _mix_hash_bits(_mix_hash_bits(hashes))


def _rolling_minima(values: np.ndarray, length: int) -> np.ndarray:
    span = 1
    while step := min(span, length - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values

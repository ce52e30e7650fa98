"""Sparse word n-gram features for paragraphs, extracted with vectorized operations on their bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Words are runs of lowercased ASCII letters, digits and non-ASCII bytes. All other bytes map to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_FILTER_BITS = 20
_WORDS_PER_BATCH = 1 << 18


class Features(NamedTuple):
    """A sparse binary matrix in COO format: distinct (paragraph, feature) pairs, sorted by paragraph."""

    paragraphs: np.ndarray
    features: np.ndarray

    def times(self, weights: np.ndarray, n_paragraphs: int) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        product = np.zeros((n_paragraphs, weights.shape[1]), weights.dtype)
        starts = np.flatnonzero(np.diff(self.paragraphs, prepend=-1))
        product[self.paragraphs[starts]] = np.add.reduceat(
            weights.take(self.features, axis=0), starts
        )
        return product

    def only(self, paragraph_mask: np.ndarray) -> Features:
        """Return the paragraphs selected by ``paragraph_mask``, reindexed from 0."""
        entry_mask = paragraph_mask[self.paragraphs]
        return Features(
            (np.cumsum(paragraph_mask) - 1)[self.paragraphs[entry_mask]],
            self.features[entry_mask],
        )

    def transposed(self) -> Features:
        order = np.argsort(self.features, kind="stable")
        return Features(self.features[order], self.paragraphs[order])


class Vocabulary:
    """The word unigrams and bigrams of a set of paragraphs, each identified by a 64-bit hash."""

    def __init__(self, paragraphs: Sequence[str]):
        self._hashes = np.unique(
            np.concatenate([hashes for _, hashes in _hash_ngrams(*packed(paragraphs))])
        )
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[self._hashes >> (64 - _FILTER_BITS)] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def features(self, data: np.ndarray, starts: np.ndarray) -> Features:
        """Return the vocabulary n-grams present in each of the paragraphs at offsets ``starts``."""
        matches = [np.empty(0, np.int64)]
        for paragraph_ids, hashes in _hash_ngrams(data, starts):
            candidates = np.flatnonzero(
                self._may_hold.take((hashes >> (64 - _FILTER_BITS)).view(np.int64))
            )
            features = np.searchsorted(self._hashes, hashes[candidates]) % len(self)
            matches.append(
                (paragraph_ids[candidates] * len(self) + features)[
                    self._hashes[features] == hashes[candidates]
                ]
            )
        flat_indices = np.sort(np.concatenate(matches))
        return Features(
            *np.divmod(flat_indices[np.diff(flat_indices, prepend=-1) != 0], len(self))
        )


def packed(paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return ``paragraphs`` as one byte array, each terminated by a newline, along with their start offsets."""
    encoded = [paragraph.encode() + b"\n" for paragraph in paragraphs]
    return (
        np.frombuffer(b"".join(encoded), np.uint8),
        np.cumsum([0, *map(len, encoded)])[:-1],
    )


def _hash_ngrams(
    data: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield paragraph indices and n-gram hashes. A word is hashed by its length and its first and last eight bytes."""
    normalized = np.zeros(len(data) + 9, np.uint8)
    normalized[1:-8] = np.frombuffer(
        data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", normalized, offset=1, strides=1)
    word_spans = np.flatnonzero(
        (normalized[1:] != 0) != (normalized[:-1] != 0)
    ).reshape(-1, 2)
    for batch_start in range(0, len(word_spans), _WORDS_PER_BATCH):
        word_starts, word_ends = word_spans[
            batch_start : batch_start + _WORDS_PER_BATCH + 1
        ].T
        mask = _LOW_BYTE_MASKS.take(np.minimum(word_ends - word_starts, 8))
        head = uint64_view[word_starts] & mask
        tail = uint64_view[np.maximum(word_starts, word_ends - 8)] & mask
        hashes = _mix_hash_bits(
            _mix_hash_bits(head)
            + tail * _HASH_MULTIPLIERS[1]
            + (word_ends - word_starts).view(np.uint64)
        )
        paragraph_ids = np.repeat(
            np.arange(len(starts)),
            np.diff(np.searchsorted(word_starts, starts), append=len(word_starts)),
        )
        yield paragraph_ids, hashes
        same_paragraph = paragraph_ids[1:] == paragraph_ids[:-1]
        yield paragraph_ids[1:][same_paragraph], _mix_hash_bits(
            hashes[:-1] * _HASH_MULTIPLIERS[2] + hashes[1:]
        )[same_paragraph]


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    return values ^ values >> np.uint64(32)

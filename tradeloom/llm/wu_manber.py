"""Multi-pattern search with block shifts (Wu and Manber, 1994) over sequences of integer word ids."""

import numpy as np

from tradeloom.llm.arrays import GOLDEN_GAMMA, concat_ranges

_BLOCK_WORDS = 3

# Texts are split into lanes, each with its own cursor, so that one vectorized step advances thousands of cursors.
_LANE_WORDS = 256


class Patterns:
    """Search index of the ``length``-word n-grams that begin at ``starts`` in ``words``, tagged with ``labels``.

    Duplicate n-grams are merged into one pattern with multiple labels.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, labels: np.ndarray, length: int
    ) -> None:
        self.length = length
        self._words = words
        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        self._slot_bits = max(16, (len(starts) * length).bit_length())

        suffix_offset = length - self._block
        self._shifts = np.full(
            2**self._slot_bits, suffix_offset + 1, np.min_scalar_type(suffix_offset + 1)
        )
        for offset in range(suffix_offset + 1):
            self._shifts[self._slots(words, starts + offset)] = suffix_offset - offset

        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys)
        starts = starts[order]
        first_indices = np.flatnonzero(
            np.append(True, ~self._same(words, starts[1:], starts[:-1]))
        )
        self._keys = keys[order][first_indices]
        self._starts = starts[first_indices]
        self._labels = labels[order]
        self._label_offsets = np.append(first_indices, len(order))

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and pattern index of every match that does not cross a text boundary in ``offsets``."""
        candidates = self._stops(words, offsets)
        keys = self._bucket_keys(words, candidates)
        first_indices = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - first_indices
        starts = np.repeat(candidates, counts)
        pattern_indices = concat_ranges(first_indices, counts)
        is_match = self._same(words, starts, self._starts[pattern_indices])
        return starts[is_match], pattern_indices[is_match]

    def labels(self, pattern_indices: np.ndarray) -> np.ndarray:
        """Return all labels of the given patterns."""
        label_starts = self._label_offsets[pattern_indices]
        return self._labels[
            concat_ranges(
                label_starts, self._label_offsets[pattern_indices + 1] - label_starts
            )
        ]

    def _stops(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        ngram_counts = np.maximum(np.diff(offsets) - self.length + 1, 0)
        lane_counts = -(-ngram_counts // _LANE_WORDS)
        cursors = (
            np.repeat(offsets[:-1], lane_counts)
            + concat_ranges(0, lane_counts) * _LANE_WORDS
        )
        ends = np.minimum(
            cursors + _LANE_WORDS, np.repeat(offsets[:-1] + ngram_counts, lane_counts)
        )
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.sort(np.concatenate(candidates))

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_ngrams(words, starts, self._block) >> (64 - self._slot_bits)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys: the last block's slot selects the bucket, and a prefix hash narrows the search in it."""
        suffix_offset = self.length - self._block
        suffixes = self._slots(words, starts + suffix_offset) << (64 - self._slot_bits)
        return suffixes | _hash_ngrams(words, starts, suffix_offset) >> self._slot_bits

    def _same(
        self, words: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_match = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_match &= words[starts + offset] == self._words[pattern_starts + offset]
        return is_match


def _hash_ngrams(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (
            (hashes ^ (hashes >> 32)) + words[starts + offset].astype(np.uint64)
        ) * GOLDEN_GAMMA
    return hashes

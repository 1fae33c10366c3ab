"""Fixed-size cache from words to token ids, with vectorized batch lookups."""

from collections.abc import Callable
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tradeloom.llm.arrays import (
    strings_to_buffers,
    flatten_lists,
    interleave,
    unflatten_lists,
    mix64,
    lengths_to_offsets,
)

# Sized so that a slot is 64 bytes. Words that do not fit are never cached and are re-encoded in every batch.
_KEY_BYTES, _SLOT_IDS = 24, 9


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts any existing entry."""

    def __init__(self, num_slots: int) -> None:
        self._slots = num_slots

    @cached_property
    def _held(self) -> tuple[np.ndarray, np.ndarray]:
        """The key and length-prefixed token ids of each slot. Allocated lazily, on workers only."""
        return np.zeros((self._slots, _KEY_BYTES // 8), np.uint64), np.zeros(
            (self._slots, 1 + _SLOT_IDS), np.int32
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each word, calling ``encode`` for cache misses. An empty string has no ids."""
        (cached_keys, cached_ids), keys = self._held, _keys(words)
        slots = (
            reduce(lambda acc, key_part: mix64(acc + key_part), keys.T, 0) % self._slots
        )
        is_miss = (cached_keys.take(slots, axis=0) != keys).any(axis=1)
        rows = cached_ids.take(slots[~is_miss], axis=0)
        hit_ids = unflatten_lists(
            rows[:, 1:][np.arange(_SLOT_IDS) < rows[:, :1]],
            lengths_to_offsets(rows[:, 0]),
        )
        miss_ids = encode(words.filter(is_miss))
        self._remember(slots[is_miss], keys[is_miss], miss_ids)
        return interleave(hit_ids, miss_ids, is_miss)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, id_lists: pa.ListArray
    ) -> None:
        (cached_keys, cached_ids), (ids, offsets) = self._held, flatten_lists(id_lists)
        rows = np.column_stack(
            [
                np.diff(offsets).astype(np.int32),
                _to_fixed_width(ids.to_numpy(), offsets, _SLOT_IDS),
            ]
        )
        cacheable = np.flatnonzero(
            (rows[:, 0] <= _SLOT_IDS) & (keys.view(np.uint8)[:, -1] < _KEY_BYTES)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        cached_keys[slots], cached_ids[slots] = (
            keys[cacheable[first_indices]],
            rows[cacheable[first_indices]],
        )


def _keys(words: pa.Array) -> np.ndarray:
    """Build a fixed-width cache key from each word's bytes, storing its length in the last byte.

    A stored length of ``_KEY_BYTES`` marks a word that is too long to cache.
    """
    data, offsets = strings_to_buffers(words)
    keys = _to_fixed_width(data, offsets, _KEY_BYTES)
    keys[:, -1] = np.minimum(np.diff(offsets), _KEY_BYTES)
    return keys.view(np.uint64)


def _to_fixed_width(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each segment of ``values`` to ``width`` elements."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return rows * np.tri(width + 1, width, -1, values.dtype).take(
        np.diff(offsets), axis=0, mode="clip"
    )

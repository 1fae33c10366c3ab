"""Suffix sorting with prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

Trigger strings split a text into phrases, each spanning from one trigger to the end of the next. The distinct phrases
form the dictionary, and their ranks in text order form the parse. Each text suffix is a phrase suffix followed by a
parse suffix. Because a phrase suffix ends at its only trigger, none is a prefix of another. Text suffixes can therefore
be sorted by their dictionary suffix rank, then by the rank of the following parse suffix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tradeloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SCAN_BYTES = 2**16


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser for comparing sliding windows of ``window`` bytes across texts.

    A string is a trigger if its minimum rolling hash is at the first or last position (a closed syncmer; Edgar, 2021).
    Like the usual hash modulo test, this depends only on the string itself. It also guarantees a complete trigger in
    every window, so phrases are short for any input and identical windows have the same first trigger.
    """

    window: int

    @property
    def gram(self) -> int:
        """The rolling hash width in bytes."""
        return min(8, self.window // 2)

    @property
    def trigger(self) -> int:
        """The trigger length in bytes: the longest that guarantees one per window, to minimize chance repeats."""
        return (self.window + self.gram + 1) // 2

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, first window offset, window count and trigger hash per phrase with window starts."""
        triggers, text_indices = self._triggers(data, offsets)
        first_starts = np.maximum(
            np.append(0, triggers + 1)[:-1], offsets[text_indices]
        )
        window_counts = (
            np.minimum(triggers, offsets[text_indices + 1] - self.window)
            - first_starts
            + 1
        )
        ngrams, hashes = self._grams(data), np.zeros(len(triggers), np.uint64)
        for offset in range(0, self.trigger - self.gram + 1, self.gram):
            hashes = mix64(hashes + ngrams[triggers + offset])
        return tuple(
            column[window_counts > 0]
            for column in (
                text_indices,
                first_starts - offsets[text_indices],
                window_counts,
                hashes.view(np.int64),
            )
        )

    def unique_windows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the start positions of windows that occur once. Texts must be at least one window long."""
        sorted_starts = self.suffix_array(data, offsets)
        windows = _to_binary_array(
            sliding_window_view(data, self.window)[sorted_starts]
        )
        differs_from_next = np.asarray(pc.not_equal(windows[1:], windows[:-1]))
        is_unique = np.zeros(len(data), bool)
        is_unique[sorted_starts] = np.append(True, differs_from_next) & np.append(
            differs_from_next, True
        )
        return is_unique

    def suffix_array(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return all window start positions in suffix order. Texts must be at least one window long."""
        triggers, text_indices = self._triggers(data, offsets)
        # A text with n triggers has n + 1 phrases. The last phrase runs to the end of the text.
        starts = np.sort(np.append(offsets[:-1], triggers))
        ends = np.sort(np.append(triggers + self.trigger, offsets[1:]))
        phrase_counts = np.bincount(text_indices, minlength=len(offsets) - 1) + 1

        phrases = sliding_window_view(
            np.pad(data, (0, self.window + 1)), self.window + 1
        )[starts]
        lengths = ends - starts
        phrases *= np.arange(self.window + 1) < lengths[:, None]
        # Append the length to distinguish zero bytes in a phrase from padding.
        parse = _lexicographic_ranks(
            np.hstack([phrases, lengths.astype(">u4")[:, None].view(np.uint8)])
        )
        parse_suffix_ranks = _suffix_ranks(
            parse, np.repeat(lengths_to_offsets(phrase_counts)[1:], phrase_counts)
        )

        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        next_trigger_indices = np.searchsorted(triggers, window_starts)
        phrase_indices = next_trigger_indices + text_indices[next_trigger_indices]
        _, first_indices, dictionary_indices = np.unique(
            parse[phrase_indices], return_index=True, return_inverse=True
        )
        dictionary = phrase_indices[first_indices]
        suffix_counts = lengths[dictionary] - self.trigger + 1
        suffixes = sliding_window_view(
            np.pad(phrases[dictionary], ((0, 0), (0, self.window))), self.window + 1, 1
        )
        dictionary_suffix_ranks = _lexicographic_ranks(
            suffixes[np.arange(self.window + 1) < suffix_counts[:, None]]
        )

        phrase_suffix_ranks = dictionary_suffix_ranks[
            lengths_to_offsets(suffix_counts)[dictionary_indices]
            + window_starts
            - starts[phrase_indices]
        ]
        return window_starts[
            np.argsort(
                phrase_suffix_ranks * len(parse)
                + parse_suffix_ranks[phrase_indices + 1]
            )
        ]

    def _grams(self, data: np.ndarray) -> np.ndarray:
        return (
            sliding_uint64(data)
            if self.gram == 8
            else sliding_uint64(data) & np.uint64(256**self.gram - 1)
        )

    def _triggers(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every trigger that does not cross a text boundary."""
        span = self.trigger - self.gram + 1
        ngrams = self._grams(data)[: max(len(data) - self.gram + 1, 0)]
        trigger_chunks = [np.zeros(0, np.int64)]
        for chunk_start in range(0, len(data) - self.trigger + 1, _SCAN_BYTES):
            hashes = (
                ngrams[chunk_start : chunk_start + _SCAN_BYTES + span - 1]
                * GOLDEN_GAMMA
                >> 32
            ).astype(np.uint32)
            minima = _sliding_minima(hashes, span)
            trigger_chunks.append(
                chunk_start
                + np.flatnonzero(
                    (minima == hashes[: len(minima)]) | (minima == hashes[span - 1 :])
                )
            )
        triggers = np.concatenate(trigger_chunks)
        text_indices = np.searchsorted(offsets, triggers, "right") - 1
        in_bounds = triggers + self.trigger <= offsets[text_indices + 1]
        return triggers[in_bounds], text_indices[in_bounds]


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(rows.shape[1]),
        len(rows),
        [None, pa.py_buffer(np.ascontiguousarray(rows))],
    )


def _lexicographic_ranks(rows: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row of bytes in lexicographic order."""
    return (
        pc.rank(_to_binary_array(rows), tiebreaker="dense").to_numpy().astype(np.int64)
        - 1
    )


def _suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank each suffix ``symbols[i:ends[i]]`` using prefix doubling."""
    ranks = symbols
    positions = np.arange(len(symbols))
    step = 1
    while (in_bounds := positions + step < ends).any():
        next_ranks = np.where(in_bounds, np.roll(ranks, -step) + 1, 0)
        ranks = np.unique(ranks * (len(symbols) + 1) + next_ranks, return_inverse=True)[
            1
        ]
        step = 2 * step
    return ranks

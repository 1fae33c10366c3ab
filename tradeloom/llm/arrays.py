"""Vectorized operations on strings and lists, represented as a flat NumPy array plus segment offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totaling at most ``max_elements``. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``strings_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of a list array. Null lists are treated as empty, and null elements are dropped."""
    elements = lists.flatten()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
    if elements.null_count:
        return (
            elements.drop_null(),
            lengths_to_offsets(np.asarray(elements.is_valid()))[offsets],
        )
    return elements, offsets


def unflatten_lists(
    elements: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from elements and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def interleave(first: pa.Array, second: pa.Array, from_second: np.ndarray) -> pa.Array:
    """Merge two arrays, taking the next element of the second wherever the mask is set."""
    indices = (
        np.where(
            from_second, len(first) + np.cumsum(from_second), np.cumsum(~from_second)
        )
        - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = False
) -> pa.ListArray:
    """Split each text into non-empty words on the ``separators`` bytes. If ``lower`` is set, lowercase A to Z first."""
    data, offsets = strings_to_buffers(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = strings_from_buffers(
        np.frombuffer(raw.translate(None, separators), np.uint8),
        lengths_to_offsets(inclusive_ends + 1 - starts),
    )
    return unflatten_lists(words, np.searchsorted(starts, offsets))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of the bytes of each span."""
    block_counts = np.maximum((ends - starts + 7) >> 3, 1)
    positions = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(ends, block_counts) - positions
    blocks = sliding_uint64(data)[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    keys = (remaining + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(blocks + keys), lengths_to_offsets(block_counts)[:-1])


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = strings_to_buffers(strings)
    return hash_spans(data, offsets[:-1], offsets[1:], seed)

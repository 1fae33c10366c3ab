"""Compute word shingle sets and their MinHash signatures."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tradeloom.llm import arrays
from tradeloom.llm.documents import WHITE_SPACE

LABEL_BYTES = 2


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Words are split on ASCII whitespace, with A-Z lowercased. A text that has at least one word but fewer than
    ``shingle_size`` produces a single shingle.
    """
    words, offsets = arrays.flatten_lists(
        arrays.split_words(texts, WHITE_SPACE.encode(), lower=True)
    )
    n_words = np.diff(offsets)
    padding = shingle_size - 1
    # Zero-pad each text so that short texts still form a full shingle.
    padded = np.insert(arrays.hash_strings(words), np.repeat(offsets[1:], padding), 0)
    hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for i in range(shingle_size):
        hashes = hashes * arrays.GOLDEN_GAMMA + padded[i : i + len(hashes)]

    starts = offsets[:-1] + padding * np.arange(len(texts))
    counts = np.maximum(n_words - padding, n_words > 0)
    hashes = hashes[arrays.concat_ranges(starts, counts)].view(np.int64)
    bounds = arrays.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return arrays.unflatten_lists(
        hashes[is_first[:-1]], arrays.lengths_to_offsets(is_first)[bounds]
    )


def sketches(sets: pa.ListArray, num_perm: int) -> pa.StructArray:
    """Return the size (``n_shingles``), 128-bit hash (``set_hash``) and MinHash ``signature`` of each set.

    A signature stores the low bits of the set's minimum under each of ``num_perm`` hash functions (b-bit MinHash).
    Two signatures match at a given position with probability at least the Jaccard similarity of their sets.
    """
    shingles, offsets = arrays.flatten_lists(sets)
    shingles, sizes = shingles.to_numpy(), np.diff(offsets)
    hashes = (arrays.mix64(shingles.view(np.uint64)) >> 32).astype(np.uint32)
    multipliers = (
        arrays.mix64(
            np.arange(1, num_perm + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        ).astype(np.uint32)
        | 1
    )

    non_empty = np.flatnonzero(sizes)
    minhashes = np.zeros((len(sets), num_perm), f"<u{LABEL_BYTES}")
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(multipliers):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, permuted), offsets[non_empty]
        )

    set_hashes = [
        blake2b(shingle_set, digest_size=16).digest()
        for shingle_set in np.split(shingles, offsets[1:])[:-1]
    ]
    signatures = arrays.strings_from_buffers(
        minhashes.view(np.uint8).ravel(),
        LABEL_BYTES * num_perm * np.arange(len(sets) + 1),
    )
    columns = sizes, pa.array(set_hashes, pa.binary()), signatures
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_hash", "signature"])

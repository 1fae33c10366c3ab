"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

WORD = r"[^\x20\x09-\x0D]+"


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def find_contamination(texts, benchmark_items, ngram_size: int = 13) -> list[tuple]:
    """Return the word count, contaminated word positions and matching benchmark item ids for each text."""

    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ngram_index = {}
    for item_id, text in benchmark_items:
        for item_ngram in sliding_windows(
            split_words(text), min(ngram_size, len(split_words(text))) or 1
        ):
            ngram_index.setdefault(item_ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    results = []
    for words in map(split_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        results.append((len(words), sorted(matched_positions), sorted(matched_ids)))
    return results


def find_near_duplicates(texts, min_percent: int) -> list[tuple]:
    """Return each text's distinct shingle count and the smallest index in its near-duplicate cluster."""
    tokenized = [tuple(re.findall(WORD, lower(text))) for text in texts]
    shingle_sets = [
        set(sliding_windows(words, min(5, len(words)) or 1)) for words in tokenized
    ]
    pairs = combinations([i for i, shingles in enumerate(shingle_sets) if shingles], 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= min_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = components(edges)
    return [(len(shingles), roots.get(i, i)) for i, shingles in enumerate(shingle_sets)]


def components(edges) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def repeated_passages(texts, length: int) -> list[tuple]:
    """Remove repeated passages and return each text's original byte length, removed spans and remaining bytes."""
    corpus = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in corpus for window in sliding_windows(data, length)
    )
    results = []
    for data in corpus:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (len(data), [(span[0], span[-1] + 1) for span in spans], remaining_bytes)
        )
    return results


def find_pattern_secrets(text: str | None) -> list[tuple]:
    """Return the type, start offset and end offset of each secret that matches a known pattern."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, lower(text))
        if len(match[2]) >= 8
    ]
    secrets += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 16
    ]
    secrets += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 32
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_base_counts(text: str | None) -> tuple:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = tuple(re.findall(WORD, text or ""))
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    ngram_counts = Counter(sliding_windows(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )

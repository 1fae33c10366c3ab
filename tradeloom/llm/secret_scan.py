"""Detect credentials in text using regexes for known formats and Shannon entropy for unknown ones."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.documents import sanitize_text
from tradeloom.llm.tasks import make_batch_udf

Span = tuple[int, int]


@dataclass(frozen=True)
class SecretPattern:
    """Regex rule that finds leftmost non-overlapping matches whose ``group`` is at least ``min_length`` long."""

    pattern: str
    group: int = 0
    min_length: int = 0

    def spans(self, text: str) -> Iterator[Span]:
        """Return the span of each full match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        )


@dataclass(frozen=True)
class EntropyRule:
    """Rule that flags runs of ``characters`` where any ``window`` reaches ``min_bits`` of entropy per character."""

    characters: str
    window: int
    min_bits: float

    def spans(self, text: str, allowed: Sequence[str]) -> Iterator[Span]:
        """Yield the full span of each high-entropy run, skipping runs that fully match an ``allowed`` pattern."""
        for match in re.finditer(f"[{self.characters}]{{{self.window},}}", text):
            is_allowed = any(re.fullmatch(pattern, match[0]) for pattern in allowed)
            if not is_allowed and any(
                bits >= self.min_bits
                for bits in window_entropies(match[0], self.window)
            ):
                yield match.span()


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = {
    "assign": SecretPattern(_ASSIGNMENT, group=2, min_length=8),
    "access": SecretPattern(r"AKIA[A-Z0-9]{12,}"),
    "hex": SecretPattern(r"[0-9a-f]{32,}"),
}

# A random 20-character string has about 3.4 bits of entropy per character in hex and 4.0 in base64.
ENTROPY_RULES = {
    "entropy_hex": EntropyRule("0-9A-Fa-f", 20, 3.0),
    "entropy_base64": EntropyRule("A-Za-z0-9+/_=-", 20, 3.9),
}

# High-entropy false positives: delimited words and numbers, camelCase names, UUIDs, placeholders and alphabets.
ALLOWLIST_PATTERNS = (
    r"[-_/+=]*+(?:(?:[A-Z]?[a-z]++[0-9]{0,4}|[A-Z]++|[0-9]++)(?:[-_/+=]++|$))++",
    r"(?:[-_/]?[A-Z]?[a-z]{2,}+)++[0-9]*",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",
)

_SECRETS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def scan_secrets(
    documents: DataFrame,
    shapes: Mapping[str, SecretPattern] = SECRET_PATTERNS,
    classes: Mapping[str, EntropyRule] = ENTROPY_RULES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding.

    Offsets are zero-based and counted in code points. Findings are sorted by start, then by rule order, and findings
    of different kinds may overlap. The ``allowed`` patterns only suppress entropy findings.

    Each row, including duplicates, is scanned independently with no shuffle or truncation. Null or empty text has no
    findings, and empty input returns an empty DataFrame. An existing ``secrets`` column is overwritten.
    """

    def find_secrets(text: str) -> list[tuple[str, int, int]]:
        findings = [
            (kind, *span)
            for kind, pattern in shapes.items()
            for span in pattern.spans(text)
        ]
        findings += [
            (kind, *span)
            for kind, rule in classes.items()
            for span in rule.spans(text, allowed)
        ]
        return sorted(findings, key=lambda finding: finding[1])

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text) for text in texts.to_pylist()], _SECRETS_TYPE
        )

    scan_udf = make_batch_udf(
        documents.sparkSession,
        scan_batch,
        "array<struct<kind: string, start: int, end: int>>",
    )
    return documents.withColumn("secrets", scan_udf(sanitize_text()))


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    Entropy is ``log2(window_size) - sum(c * log2(c)) / window_size`` over the character counts ``c``. The sum is
    updated incrementally, since each step only changes the counts of the incoming and outgoing characters.
    """
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts, total = Counter(), 0.0
    for position, incoming in enumerate(candidate):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window_size - 1:
            yield round((terms[window_size] - total) / window_size, 9)
            outgoing = candidate[position - window_size + 1]
            total -= terms[counts[outgoing]] - terms[counts[outgoing] - 1]
            counts[outgoing] -= 1

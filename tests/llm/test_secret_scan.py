"""Tests for secret scanning. All credentials are fake."""

import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tradeloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets, window_entropies

NON_SECRETS = [
    "3f2b8c1e-9d4a-4e7f-b6a0-5c1d2e3f4a5b",
    "abcdefghijklmnopqrstuvwxyz",
    "getBlockJumpsWithFrozenVary",
    "org/wiki/Quick-brown_fox/2019/jumps",
    "Zwoelfboxkaempferjagdviktorquer",
    "Zq8Kp2Vx7Lm4Rt9WEXAMPLEKEY",
    "31415926535897932384626",
]


@given(st.text("abcdef", max_size=40), st.integers(1, 12))
@settings(deadline=None, database=None)
def test_incremental_entropies_match_brute_force(candidate, window_size):
    distributions = [
        [count / window_size for count in Counter(part).values()]
        for part in brute_force.sliding_windows(candidate, window_size)
    ]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert list(window_entropies(candidate, window_size)) == pytest.approx(
        expected, abs=1e-8
    )


def test_pattern_findings_match_brute_force(table):
    rng = random.Random(7)
    fragments = ["Token", "API_KEY", "paſswd", "toKen", "secret", "=", " : ", '"']
    fragments += ["AKIA", "Z9" * 3, "c0ffee12" * 2, "😀", " "]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)] + [
        "token=token: 12345678",
        *EDGE_CASE_TEXTS,
    ]
    findings = collect_by_doc_id(scan_secrets(table(texts)), "secrets")
    pattern_findings = [
        [secret for secret in doc_secrets if secret.kind in SECRET_PATTERNS]
        for doc_secrets in findings
    ]
    assert pattern_findings == [
        brute_force.find_pattern_secrets(text) for text in texts
    ]
    assert {
        secret.kind for doc_secrets in pattern_findings for secret in doc_secrets
    } == set(SECRET_PATTERNS)


def test_detects_random_keys_despite_low_entropy_padding(table):
    rng = random.Random(8)
    keys = [
        "A" * 50 + "".join(rng.choices(string.ascii_letters + string.digits, k=40))
        for _ in range(200)
    ]
    findings = collect_by_doc_id(
        scan_secrets(table([f"é {key} end" for key in keys])), "secrets"
    )
    assert (
        sum(("entropy_base64", 2, 92) in doc_secrets for doc_secrets in findings) >= 196
    )


def test_allowlist_suppresses_only_entropy_findings(table):
    docs_df = table([*NON_SECRETS, f"password={NON_SECRETS[1]}", EDGE_CASE_TEXTS[-1]])
    assert collect_by_doc_id(scan_secrets(docs_df), "secrets") == [
        *[[]] * len(NON_SECRETS),
        [("assign", 0, 35)],
        [],
    ]
    assert all(collect_by_doc_id(scan_secrets(docs_df, allowed=()), "secrets")[1:-1])

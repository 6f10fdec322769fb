"""Tests for secret scanning. All keys and passwords in this file are fake."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seatwise.llm.secret_scan import (
    SecretRules,
    find_secrets,
    scan_text,
    redact,
    window_entropies,
)
from tests.llm.corpus import documents

RANDOM_KEY = "q7Zp2LxV9mB4tYk0RwN8cHs3GdJ6uFa1"


@settings(deadline=None, database=None)
@given(st.text("abc01", max_size=60), st.integers(1, 12))
def test_sliding_window_entropy_matches_brute_force(text, window):
    counts = [
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in values)
        for values in counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "text, findings",
    [
        ('é😀 API_KEY" = "abcdef"', [("assign", 3, 21)]),
        ("token=abcde", []),
        ("token=token:abcdefgh", []),
        ("toKen=abcdefgh", []),
        ("AKIA" + "Q" * 15, []),
        ("AKIA" + "Q" * 16, [("access", 0, 20)]),
        ("z" + "a" * 23, []),
        ("z" + "a" * 24, [("hex", 1, 25)]),
        ("secret:" + "0" * 24, [("assign", 0, 31), ("hex", 7, 31)]),
        (f"use {RANDOM_KEY}.", [("entropy_base64", 4, 36)]),
        (f"token={RANDOM_KEY}", [("assign", 0, 38)]),
        ("9F3B7A01C5E8D2460BD1A7", [("entropy_hex", 0, 22)]),
        ("K5XQ2ZJ7WM4RT6YN3HLPGV", [("entropy_base32", 0, 22)]),
        ("thequickbrownfoxjumpsoverthelazydog 31415926535897932384626433z"[:-4], []),
        (
            f"sha256-{RANDOM_KEY} EXAMPLE{RANDOM_KEY} 3f2b8c1e-9a47-4d05-b6e3-71c0d8f5a294",
            [],
        ),
    ],
)
def test_scan_text_returns_expected_findings(text, findings):
    assert scan_text(text, SecretRules()) == findings


def test_sliding_window_detects_key_inside_low_entropy_string():
    [(kind, start, end)] = scan_text("x" * 200 + RANDOM_KEY + "x" * 200, SecretRules())
    assert kind == "entropy_base64" and 190 <= start <= 200 and 232 <= end <= 242


def test_allowlist_suppresses_only_entropy_findings():
    assert scan_text(
        f"{RANDOM_KEY} passwd={RANDOM_KEY}", SecretRules(allowed=("^q7Z",))
    ) == [("assign", 33, 72)]


def test_scans_full_text_of_every_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "token=abcdef"),
        (3, "token=abcdef"),
        (3, "token=abcdef"),
    ]
    rows.append((4, "word " * 200_000 + RANDOM_KEY))
    actual = [
        (row.doc_id, list(map(tuple, row.findings)))
        for row in find_secrets(documents(spark, rows)).collect()
    ]
    assign_findings = [("assign", 0, 12)]
    trailing_findings = [("entropy_base64", 10**6, 10**6 + 32)]
    assert actual == [
        (1, []),
        (2, []),
        (None, assign_findings),
        (3, assign_findings),
        (3, assign_findings),
        (4, trailing_findings),
    ]
    assert find_secrets(documents(spark, [])).collect() == []


def test_overlapping_findings_are_redacted_once(spark):
    docs_df = documents(
        spark, [(1, f"é secret:{'0' * 24} and {RANDOM_KEY}!"), (2, None), (3, "clean")]
    )
    redacted = [row[0] for row in docs_df.select(redact(col("text"))).collect()]
    assert redacted == ["é [SECRET] and [SECRET]!", None, "clean"]

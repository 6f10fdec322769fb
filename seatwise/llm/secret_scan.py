"""Detect credentials in text, using regex patterns for known formats and entropy for the rest.

Candidates are long runs of characters commonly used in keys. Within each candidate, a window slides over
the runs of every character class, and its Shannon entropy is updated incrementally from the incoming and
outgoing characters. Windows above the class's threshold are merged into spans, unless the candidate matches
the allowlist. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from seatwise.llm.runtime import make_text_udf

Finding = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The full match is reported if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a ``window`` of these characters with at least ``min_bits`` per character.

    A span must also match ``evidence``, which filters out long words and plain numbers.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    evidence: str


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0, r"[0-9][A-Fa-f]+[0-9]"),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.6, r"[A-Z][2-7]+[A-Z]"),
    CharacterClass(
        "entropy_base64",
        "A-Za-z0-9+/_-",
        24,
        4.1,
        r"[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z]{2}",
    ),
)
# High-entropy false positives: UUIDs, integrity digests, sequential characters and placeholders.
ALLOWLIST_PATTERNS = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)0123456789|abcdefghij",
    r"(?i)example|placeholder|changeme",
)


@dataclass(frozen=True)
class SecretRules:
    """Scanner rules. ``allowed`` patterns are searched in each candidate and never suppress a ``shapes`` match."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS
    candidate: str = r"[A-Za-z0-9+/_-]{20,}"


def find_secrets(
    documents_df: DataFrame, rules: SecretRules = SecretRules()
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row, including duplicates and rows with a null id.

    Each finding has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). Findings are sorted by
    start, then by kind in rule order. Null or empty texts have no findings, and long texts are scanned in full.
    Empty input returns no rows, and other columns are ignored.
    """
    findings_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )
    scan_udf = make_text_udf(
        lambda texts: pa.array(
            [scan_text(text.decode(errors="replace"), rules) for text in texts],
            findings_type,
        ),
        "array<struct<kind: string, start: long, end: long>>",
    )
    return documents_df.select("doc_id", scan_udf("text").alias("findings"))


def redact(
    text: Column, rules: SecretRules = SecretRules(), mask: str = "[SECRET]"
) -> Column:
    """Replace detected secrets with ``mask``, merging overlapping findings. Nulls are preserved."""

    def mask_secrets(original: str) -> str:
        parts, cursor = [], 0
        for _, start, end in scan_text(original, rules):
            if start >= cursor:
                parts += [original[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, original[cursor:]])

    redact_udf = make_text_udf(
        lambda texts: pa.array(
            [mask_secrets(raw.decode(errors="replace")) for raw in texts]
        ),
        "string",
    )
    return when(text.isNotNull(), redact_udf(text))


def scan_text(text: str, rules: SecretRules) -> list[Finding]:
    """Return the pattern matches in ``text``, plus any high-entropy spans not already fully covered."""
    findings = [
        (secret_pattern.kind, *match.span())
        for secret_pattern in rules.shapes
        for match in re.finditer(secret_pattern.pattern, text, re.ASCII)
        if len(match[secret_pattern.group]) >= secret_pattern.min_length
    ]
    covered = bytearray(len(text))
    for _, start, end in findings:
        covered[start:end] = b"\1" * (end - start)
    for candidate in re.finditer(rules.candidate, text):
        if any(re.search(pattern, candidate[0]) for pattern in rules.allowed):
            continue
        for character_class in rules.classes:
            for start, end in _find_high_entropy_spans(
                text, *candidate.span(), character_class
            ):
                if covered.find(0, start, end) >= 0:
                    findings.append((character_class.kind, start, end))
                    covered[start:end] = b"\1" * (end - start)
    return sorted(findings, key=lambda finding: finding[1])


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy of each full sliding window in bits per character, in O(1) per step.

    For character counts c, entropy is ``log2(window) - sum(c * log2(c)) / window``. Each step updates two counts.
    """
    increments = _entropy_increments(window)
    counts = Counter()
    total = 0.0
    for position, incoming_char in enumerate(text):
        if position >= window:
            outgoing_char = text[position - window]
            counts[outgoing_char] -= 1
            total -= increments[counts[outgoing_char]]
        total += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if position >= window - 1:
            yield math.log2(window) - total / window


def _find_high_entropy_spans(
    text: str, scan_start: int, scan_end: int, rule: CharacterClass
) -> list[list[int]]:
    spans: list[list[int]] = []
    for run in re.compile(f"[{rule.characters}]{{{rule.window},}}").finditer(
        text, scan_start, scan_end
    ):
        for start, entropy in enumerate(
            window_entropies(run[0], rule.window), run.start()
        ):
            if entropy < rule.min_bits:
                continue
            if spans and start <= spans[-1][1]:
                spans[-1][1] = start + rule.window
            else:
                spans.append([start, start + rule.window])
    return [span for span in spans if re.compile(rule.evidence).search(text, *span)]


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in ``c * log2(c)`` from c to c + 1, for each count c below ``window``."""
    return [
        (count + 1) * math.log2(count + 1) - count * math.log2(max(count, 1))
        for count in range(window)
    ]

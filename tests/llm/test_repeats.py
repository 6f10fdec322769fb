from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from seatwise.errors import JobError
from seatwise.llm.repeats import RepeatRules, remove_repeats
from tests.llm.corpus import documents, apply_random_edits, generate_text


def brute_force_remove_repeats(rows, window=50):
    """Return the removed spans and remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, content in enumerate(windows):
            if content in seen:
                removal_mask[start : start + window] = b"\1" * window
        seen.update(windows)
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = (
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            remaining_bytes,
        )
    return result


def make_repetitive_corpus():
    rng = random.Random(1)
    passage = generate_text(rng, 60, "east")
    line = generate_text(rng, 9)
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {rng.choice([passage, line])} {generate_text(rng, 5)}"
        for _ in range(60)
    ]
    texts += (
        [apply_random_edits(rng, passage, 3) for _ in range(20)]
        + [passage] * 12
        + [generate_text(rng, 40) for _ in range(10)]
    )
    texts += [
        long_text,
        long_text[59_000:63_000],
        "a" * 300,
        "b" + "a" * 60,
        "ab" * 90,
        "ba" * 40,
        generate_text(rng, 20) * 3,
    ]
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 49,
        "0123456789" * 5,
        "0123456789" * 5,
        "\0" * 55,
        "\0" * 50 + "!",
    ]
    rng.shuffle(texts)
    return [(index * 7 - 100, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "rules",
    [
        RepeatRules(),
        RepeatRules(max_array_bytes=10**6, hot_in_chunk=10**6, hot_in_corpus=10**6),
        RepeatRules(
            max_array_bytes=600,
            hot_in_chunk=4,
            hot_in_corpus=9,
            bucket_bytes=20_000,
            fan_out=3,
        ),
        RepeatRules(window=21),
    ],
    ids=[
        "default",
        "suffix arrays only",
        "hot anchors and relayed packets",
        "short window",
    ],
)
def test_remove_repeats_matches_brute_force(cluster_like, rules):
    rows = make_repetitive_corpus()
    result = remove_repeats(documents(cluster_like, rows), rules).collect()
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in result
    } == brute_force_remove_repeats(rows, rules.window)
    assert {row.doc_id: row.n_bytes for row in result} == {
        doc_id: len((text or "").encode()) for doc_id, text in rows
    }


def test_very_long_periodic_texts(spark):
    rows = [
        (1, "a" * 60),
        (2, "a" * 2_000_000 + "!"),
        (3, "word " * 400_000),
        (4, "? " + "word " * 400_000),
    ]
    result = {
        row.doc_id: list(map(tuple, row.spans))
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert result == {1: [], 2: [(0, 2_000_000)], 3: [], 4: [(1, 2_000_002)]}


def test_matches_do_not_cross_document_boundaries(spark):
    text = (
        generate_text(random.Random(2), 40, "north")
        .encode()
        .decode("ascii", "ignore")[:80]
    )
    result_df = remove_repeats(
        documents(spark, [(1, text[:40]), (2, text[40:]), (3, text)], partitions=1)
    )
    assert [row.spans for row in result_df.collect()] == [[], [], []]


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(random.Random(3), 30)
    rows = [(1, text), (1, text), (1, None), (2, text), (None, text), (None, None)]
    result = Counter(
        (row.doc_id, bytes(row.kept))
        for row in remove_repeats(documents(spark, rows)).collect()
    )
    assert result == Counter(
        [(1, text.encode()), (2, b""), (None, text.encode()), (None, b"")]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_rejects_window_below_minimum():
    with pytest.raises(JobError):
        RepeatRules(window=3)

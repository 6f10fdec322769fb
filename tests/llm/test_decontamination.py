from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from seatwise.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from seatwise.session import create_literal_df
from tests.llm.corpus import documents, generate_text


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(rows, items):
    """Map each doc_id to (word count, matched word count, matched benchmark item IDs, contamination flag)."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    result = {}
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        item_ids = sorted(
            str(item_id) for item_id in matched_ids if item_id is not None
        )
        result[doc_id] = (
            len(words),
            len(hit_positions),
            item_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return result


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "rules",
    [ContaminationRules(), ContaminationRules(shard_bytes=3000, block_bytes=600)],
    ids=["default", "in pieces"],
)
def test_contamination_matches_brute_force(spark, rules):
    rng = random.Random(9)
    items = [
        (item_id, generate_text(rng, rng.randint(13, 40))) for item_id in range(5, 12)
    ]
    items += [
        (1, "Short Item"),
        (2, items[0][1]),
        (3, None),
        (4, "?!"),
        (20, "echo " * 15),
    ]
    items += [(None, "no name"), items[1]]
    texts = [
        None,
        "",
        "short",
        "item",
        "A SHORT-item.",
        "echo " * 40,
        "echo " * 12,
        "no name",
    ]
    texts.append(f"{items[1][1]} {items[5][1]}")
    for _ in range(40):
        words = rng.choice(items[:7])[1].split()
        start = rng.randrange(len(words))
        texts.append(
            f"{generate_text(rng, rng.randint(0, 400))} {', '.join(words[start : start + rng.randint(10, 30)])} end"
        )
    rows = list(enumerate([*texts, f"{generate_text(rng, 30_000)} {items[2][1]}"]))
    result = find_contamination(
        documents(spark, [*rows, rows[5]]), make_benchmark_df(spark, items), rules
    ).collect()
    assert len(result) == len(rows)
    assert {
        r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in result
    } == brute_force_contamination(rows, items)


def test_reports_maximal_matches_with_offsets(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            (7, make_numbered_words("w", 0, 30)),
            (8, make_numbered_words("v", 0, 30)),
            (9, "absent"),
        ],
    )
    docs_df = documents(
        spark,
        [
            (1, f"a b {make_numbered_words('w', 4, 24)} c"),
            (2, f"d {make_numbered_words('v', 3, 8)}"),
        ],
    )
    matches = {
        row.doc_id: list(map(tuple, row.matches))
        for row in find_contamination(docs_df, benchmark_df).collect()
    }
    assert matches == {1: [(2, 20, "7", 4)], 2: []}
    assert sorted(
        map(tuple, find_longest_matches(docs_df, benchmark_df).collect())
    ) == [("7", 20, 4, 1, 2), ("8", 5, 3, 2, 1)]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = make_numbered_words("w", 0, 13)
    at_limit, below_limit = (
        f"{item} {make_numbered_words('x', 13, n_words)}" for n_words in (260, 261)
    )
    docs_df = documents(
        spark,
        [
            (1, at_limit),
            (2, below_limit),
            (2, below_limit),
            (2, item),
            (None, item),
            (None, None),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, item)]))
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [(2, below_limit), (2, below_limit), (None, None), (3, None)]
    )


def test_multi_block_decontamination_is_single_pass_without_shuffle(cluster_like):
    items = [(i, make_numbered_words(f"w{i}x", 0, 20)) for i in range(30)]
    rows = [(i, f"{text} tail" if i % 3 else "clean words") for i, text in items]
    rules = ContaminationRules(block_bytes=400)
    clean_df = drop_contaminated(
        documents(cluster_like, rows), make_benchmark_df(cluster_like, items), rules
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("over_texts(") == 1
        and "Exchange" not in plan
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 30, 3))
    longest_matches = find_longest_matches(
        documents(cluster_like, rows), make_benchmark_df(cluster_like, items), rules
    ).collect()
    assert {(row.doc_id, row.length) for row in longest_matches} == {
        (i, 20) for i in range(30) if i % 3
    }


def test_matches_long_and_periodic_items(spark):
    long_text = make_numbered_words("w", 0, 20_000)
    periodic_text = "echo " * 20_000
    docs_df = documents(spark, [(1, long_text), (2, periodic_text)])
    benchmark_df = make_benchmark_df(spark, [(7, long_text), (8, periodic_text)])
    long_row, periodic_row = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert list(map(tuple, long_row.matches)) == [(0, 20_000, "7", 0)] and (
        periodic_row.n_hit,
        periodic_row.item_ids,
    ) == (20_000, ["8"])


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, "word")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "word")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )

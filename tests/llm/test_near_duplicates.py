from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seatwise.llm.arrays import lengths_to_offsets
from seatwise.llm.linking import connected_components
from seatwise.llm.near_duplicates import (
    SimilarityRules,
    drop_near_duplicates,
    group_near_duplicates,
)
from seatwise.llm.set_sketch import (
    JointLikelihood,
    choose_lsh_bands,
    merge,
    build_set_sketches,
)
from seatwise.session import create_literal_df
from tests.llm.corpus import documents, apply_random_edits, generate_text


def brute_force_clusters(rows, rules):
    """Map each doc_id to its distinct shingle count and the smallest doc_id in its connected component."""
    shingles = {}
    for doc_id, text in rows:
        words, size = (text or "").encode().lower().split(), rules.shingle_words
        shingles[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= rules.min_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return {
        doc_id: (len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    }


def make_near_duplicate_corpus():
    rng = random.Random(5)
    original = generate_text(rng, 200)
    shared_prefix = generate_text(rng, 70)
    edit_chain = [generate_text(rng, 200)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        original,
        *(apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(70)),
        *edit_chain,
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(50)
    ] + [generate_text(rng, 30)] * 40
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[: len(long_text) // 2],
    ]
    texts += [None, None, "", " \n", "One two", "one\tTWO", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def compute_sketches(*sets):
    return build_set_sketches(
        lengths_to_offsets([len(values) for values in sets]), np.concatenate(sets)
    )


@pytest.mark.parametrize(
    "rules",
    [
        SimilarityRules(),
        SimilarityRules(3, 85, block_sketches=20, block_documents=20),
        SimilarityRules(3, 85, block_sketches=4, block_documents=8),
    ],
    ids=["default", "groups cut into few blocks", "groups cut into many blocks"],
)
def test_groups_match_brute_force(cluster_like, monkeypatch, rules):
    monkeypatch.setattr("seatwise.llm.linking.LINKS_PER_TASK", 50)
    rows = make_near_duplicate_corpus()
    result = group_near_duplicates(documents(cluster_like, rows), rules).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in result
    } == brute_force_clusters(rows, rules)
    assert len(result) == len(rows) and all(
        row.kept == (row.doc_id == row.component_id) for row in result
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_kept_once(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    rows += [
        rows[0],
        rows[1],
        (None, make_text("a", 100)),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, None, 5, 6, 7]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [1, 7, 1000])
def test_connected_components_on_shuffled_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("seatwise.llm.linking.LINKS_PER_TASK", links_per_task)
    chain = random.Random(6).sample(range(40), 40)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (99, leaf) for leaf in range(50, 60)
    ]
    root_by_node = dict(
        connected_components(
            create_literal_df(spark, edges, "node long, root long")
        ).collect()
    )
    assert root_by_node == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(2**64, size=5000, dtype=np.uint64)
    left, right, union, empty = compute_sketches(
        elements[:3], elements[2:], elements, elements[:0]
    )
    assert (merge(left, right) == union).all() and (merge(left, empty) == left).all()


@pytest.mark.parametrize(
    "common, left, right",
    [(17, 1, 2), (800, 100, 100), (300, 0, 700), (0, 50, 50), (5, 0, 0)],
)
def test_joint_estimate_and_register_collision_rate_approximate_jaccard(
    common, left, right
):
    elements = np.random.default_rng(2).integers(
        2**64, size=(100, left + common + right), dtype=np.uint64
    )
    left_sketches = compute_sketches(*elements[:, : left + common])
    right_sketches = compute_sketches(*elements[:, left:])
    estimates = JointLikelihood(
        left_sketches,
        right_sketches,
        np.full(100, left + common),
        np.full(100, right + common),
    ).estimate()
    jaccard = common / elements.shape[1]
    assert (
        estimates.mean() == pytest.approx(jaccard, abs=0.015) and estimates.std() < 0.03
    )
    assert (left_sketches == right_sketches).mean() == pytest.approx(jaccard, abs=0.01)


def test_chooses_widest_lsh_bands_within_false_negative_rate():
    assert (choose_lsh_bands(0.85, 1e-5), choose_lsh_bands(0.8, 1e-5)) == (
        (36, 7),
        (42, 6),
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    rng = random.Random(4)
    rows = [(doc_id, generate_text(rng, 60)) for doc_id in range(20)]
    deduped_df = drop_near_duplicates(documents(spark, [*rows, (20, rows[3][1])]))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))


def test_deduplicates_identical_rows_without_broadcast(cluster_like):
    retained_rows = [
        (1, "one text"),
        (3, "another"),
        (4, None),
        (None, "one text"),
        (None, None),
    ]
    result = drop_near_duplicates(
        documents(cluster_like, [*retained_rows, (2, "One text")] * 2 + [(5, "single")])
    ).collect()
    assert len(result) == 6 and {row[:2] for row in result} == {
        *retained_rows,
        (5, "single"),
    }

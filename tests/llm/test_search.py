from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from seatwise.errors import OutputError
from seatwise.llm.search import Ranking, Shard, build_index, build_posting_lists, search
from seatwise.llm.words import Words
from tests.llm.corpus import documents, generate_text


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(rows, queries, k=10, k1=1.2, b=0.75):
    """Score every document with BM25 and return each query's top k as ``(query_id, rank, doc_id, score)``."""
    doc_terms = [(doc_id, Counter(tokenize(text))) for doc_id, text in rows]
    mean_length = sum(term_counts.total() for _, term_counts in doc_terms) / len(
        doc_terms
    )
    postings = defaultdict(list)
    for doc_index, (_, term_counts) in enumerate(doc_terms):
        length_norm = k1 * (1 - b + b * term_counts.total() / mean_length)
        for term, tf in term_counts.items():
            postings[term].append((doc_index, tf * (k1 + 1) / (tf + length_norm)))
    hits = []
    for query_id, text in sorted(queries):
        scores = Counter()
        for term in set(tokenize(text)):
            idf = math.log(
                1
                + (len(doc_terms) - len(postings[term]) + 0.5)
                / (len(postings[term]) + 0.5)
            )
            scores.update(
                {doc_index: idf * weight for doc_index, weight in postings[term]}
            )
        top_k = sorted(
            scores,
            key=lambda doc_index: (
                -round(scores[doc_index], 9),
                doc_terms[doc_index][0],
            ),
        )[:k]
        hits += [
            (query_id, rank, doc_terms[doc_index][0], scores[doc_index])
            for rank, doc_index in enumerate(top_k, start=1)
        ]
    return hits


def assert_same_hits(actual, expected):
    actual = sorted(map(tuple, actual.collect()))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-6
    )


@pytest.mark.parametrize(
    "shard_bytes, ranking",
    [
        (2**25, Ranking()),
        (
            30_000,
            Ranking(k=3, block_documents=3, long_list=0.3, query_block_bytes=50_000),
        ),
    ],
    ids=["default", "many shards, waves and query blocks"],
)
def test_search_matches_brute_force(spark, tmp_path, shard_bytes, ranking):
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(400)] + [
        generate_text(rng, 20)
    ] * 60
    rng.shuffle(texts)
    rows = [
        *enumerate([generate_text(rng, 20_000), *texts, None, "", "LA, la!"]),
        (5, texts[4]),
    ]
    queries = [*rows[::20], (-1, None), (-2, "..."), (-3, "unheard"), (-4, "la")]
    build_index(documents(spark, [*rows, (None, "la la")]), str(tmp_path), shard_bytes)
    queries_df = documents(
        spark, [*queries, queries[1], (None, "la")]
    ).withColumnRenamed("doc_id", "query_id")
    assert_same_hits(
        search(queries_df, str(tmp_path), ranking),
        brute_force_bm25(rows, queries, ranking.k),
    )


def test_most_documents_are_pruned():
    rng = random.Random(8)
    texts = [generate_text(rng, 80) for _ in range(2000)]
    postings = build_posting_lists(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    shard = Shard(
        postings,
        pd.Series(np.log(1 + len(texts) / postings["sizes"]), postings["terms"]),
        80,
        Ranking(),
    )
    query = pa.array([np.unique(Words.of([texts[3].encode()]).hashes().view(np.int64))])
    [(doc_ids, _)] = shard.search(query, np.zeros(1))
    assert doc_ids[0] == 3 and shard.scored < len(texts) / 2


def test_empty_inputs_return_no_hits_and_existing_index_is_not_overwritten(
    spark, tmp_path
):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, [(1, "la")])
    for name, corpus_df, queries_df in (
        ("a", empty_df, non_empty_df),
        ("b", non_empty_df, empty_df),
    ):
        build_index(corpus_df, str(tmp_path / name))
        assert (
            search(
                queries_df.withColumnRenamed("doc_id", "query_id"), str(tmp_path / name)
            ).collect()
            == []
        )
    with pytest.raises(OutputError):
        build_index(non_empty_df, str(tmp_path / "b"))


def test_handles_shard_with_no_terms(spark, tmp_path):
    rows = [(1, None), (2, "la"), (3, "other")]
    build_index(documents(spark, rows), str(tmp_path), shard_bytes=1)
    queries_df = documents(spark, [(1, "la")]).withColumnRenamed("doc_id", "query_id")
    assert_same_hits(
        search(queries_df, str(tmp_path)), brute_force_bm25(rows, [(1, "la")])
    )

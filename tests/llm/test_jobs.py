"""Integration tests for the corpus jobs and pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seatwise.llm import jobs, specifications
from seatwise.llm.runtime import materialize
from tests.compare import assert_matches, assert_same_rows, collect_by_key
from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_repeats,
    test_search,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, apply_random_edits
from tests.llm.test_token_files import WORD_TOKENIZER_PATH, ids_of

SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def texts(sample):
    return sorted((row["doc_id"], row["text"]) for row in sample.records("documents"))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_quality_scores(spark, sample_dir, sample, texts):
    result = collect_by_key(jobs.quality_scores(spark, sample_dir), "doc_id")
    assert [result[doc_id].held_out for doc_id, _ in texts] == [
        assign_fold(doc_id, 5) == 0 for doc_id, _ in texts
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in result.values())
    held_out = [
        label for label in sample.records("labels") if result[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                result[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.9
    )


def test_secret_findings(spark, sample_dir):
    dir_with_secrets = str(Path(sample_dir).with_name("sf0.01"))
    result = collect_by_key(jobs.secret_findings(spark, dir_with_secrets), "doc_id")
    for doc_id, text in (
        jobs.read_corpus_table(spark, dir_with_secrets)
        .select("doc_id", "text")
        .collect()
    ):
        spans = {
            "assign": [
                match.span()
                for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
                if len(match[2]) >= 6
            ],
            "access": [
                match.span()
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
            "hex": [
                match.span()
                for match in re.finditer("[0-9a-f]+", text)
                if len(match[0]) >= 24
            ],
        }
        sorted_spans = sorted(
            (start, n, kind, end)
            for n, kind in enumerate(spans)
            for start, end in spans[kind]
        )
        findings = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted_spans]
        assert result[doc_id][1:5] == (
            *map(len, spans.values()),
            sha256(",".join(findings).encode()),
        )
        assert set(findings) <= set(result[doc_id].spans.split(","))
    assert sum(row.n_assign for row in result.values()) > 0


def test_mixing_rates(spark, sample_dir, texts):
    rows = jobs.mixing_rates(spark, sample_dir).collect()
    total_tokens = sum(len(text.split()) for _, text in texts)
    assert sum(row.rate * row.n_tokens for row in rows) == pytest.approx(
        total_tokens, rel=1e-3
    )
    assert all(
        row.domain_expected == pytest.approx(row.domain_target, rel=1e-3)
        for row in rows
    )


def test_near_duplicate_groups(spark, sample_dir, sample):
    assert_matches(
        jobs.near_duplicate_groups(spark, sample_dir),
        sample.db.sql(specifications.NEAR_DUPLICATE_GROUPS),
    )


def test_benchmark_contamination(spark, sample_dir, sample):
    result_df = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches(
        result_df.drop("longest_match"),
        sample.db.sql(specifications.BENCHMARK_CONTAMINATION),
    )
    assert {
        (row.n_hit > 0, row.longest_match >= 13) for row in result_df.collect()
    } == {(True, True), (False, False)}


def test_related_documents(spark, sample_dir, texts):
    expected = test_search.brute_force_bm25(
        texts, [row for row in texts if row[0] % 20 == 0]
    )
    test_search.assert_same_hits(jobs.related_documents(spark, sample_dir), expected)


def test_repeated_passages(spark, sample_dir, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_text),
            len(spans),
            sha256(deduped_text),
        )
        for doc_id, (spans, deduped_text) in test_repeats.brute_force_remove_repeats(
            texts
        ).items()
    ]
    assert_same_rows(jobs.repeated_passages(spark, sample_dir).collect(), expected)


def test_token_export(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    expected = []
    offset = 0
    for doc_id, text in texts:
        token_ids = np.array(ids_of(tokenizer, text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(jobs.token_export(spark, sample_dir).collect(), expected)


def test_document_languages(spark, sample_dir, sample):
    result = collect_by_key(jobs.document_languages(spark, sample_dir), "doc_id")
    held_out = [
        row for row in sample.records("documents") if assign_fold(row["doc_id"], 4) == 2
    ]
    assert {doc_id for doc_id, row in result.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean([result[row["doc_id"]].lang_pred == row["lang"] for row in held_out])
        >= 0.95
    )


def write_corpus_folder(folder, sample_dir, rows):
    """Copy the sample labels and benchmark to `folder` and write `rows` as documents, adding conflicting columns."""
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(Path(sample_dir, f"{name}.parquet")),
            folder / f"{name}.parquet",
        )
    fields = [
        *pq.read_schema(Path(sample_dir, "documents.parquet")),
        *((name, pa.int32()) for name in CONFLICTING_COLUMNS),
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(fields)), folder / "documents.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, sample, tmp_path
):
    rows, items = sample.records("documents"), [
        tuple(item.values()) for item in sample.records("benchmark")
    ]
    high_quality_ids = {
        label["doc_id"] for label in sample.records("labels") if label["quality"]
    }
    base_doc = next(
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2000
    )
    # Inject low-quality text, an exact duplicate, a near-duplicate and benchmark-contaminated text.
    injected_texts = [
        " ".join(f"{word}$$$" for word in base_doc["text"].split()),
        base_doc["text"],
    ]
    injected_texts += [
        apply_random_edits(random.Random(1), base_doc["text"], 2),
        f"{items[0][1]} {items[1][1]}",
    ]
    rows += [
        {**base_doc, "doc_id": 1000 + n, "text": text}
        for n, text in enumerate(injected_texts)
    ]
    rows += [base_doc, {"doc_id": 2000}, {"text": base_doc["text"][::-1]}]
    input_dir = write_corpus_folder(tmp_path, sample_dir, rows)

    stage_dfs = [jobs.read_corpus_table(spark, input_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, quality_filtered, deduped, decontaminated, mixed = (
        [row[:2] for row in df.collect()] for df in stage_dfs[:-1]
    )

    def get_ids(stage_rows):
        return sorted(doc_id for doc_id, _ in stage_rows if doc_id is not None)

    assert len(high_quality_ids - set(get_ids(quality_filtered))) <= 1
    assert [
        sorted(set(get_ids(stage_rows)) & set(range(1000, 1004)))
        for stage_rows in (quality_filtered, deduped, decontaminated)
    ] == [
        [1001, 1002, 1003],
        [1003],
        [],
    ]
    clusters = test_near_duplicates.brute_force_clusters(
        [row for row in quality_filtered if row[0] is not None], jobs.SimilarityRules()
    )
    assert get_ids(deduped) == sorted(
        doc_id
        for doc_id, (_, component_id) in clusters.items()
        if doc_id == component_id
    )
    contamination = test_decontamination.brute_force_contamination(deduped, items)
    assert set(decontaminated) == {
        row for row in deduped if not contamination[row[0]][-1]
    }
    assert len(set(mixed)) < len(mixed) and set(mixed) < set(decontaminated)
    assert [
        row.doc_id for row in stage_dfs[-1].dropna().orderBy("start").collect()
    ] == get_ids(mixed)
    assert_same_rows(
        corpus_pipeline.run(spark, input_dir).collect(), stage_dfs[-1].collect()
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_folder(tmp_path, sample_dir, [])
        ).collect()
        == []
    )

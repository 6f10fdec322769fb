"""Tests that a Python worker releases memory between pipeline steps."""

from __future__ import annotations

import gc
import os
import weakref
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest

from seatwise.llm.runtime import map_batches, make_text_udf
from seatwise.llm.tokenizing import Vocabulary, encoder_for


def lengths(texts):
    return pa.array(map(len, texts))


@pytest.fixture
def run_task(spark):
    """Simulate a worker by running, in-process, the function that ``map_batches`` passes to ``mapInArrow``."""

    def run(batch_fn):
        mock_df = Mock(sparkSession=spark)
        map_batches(mock_df, batch_fn, "n long")
        return list(mock_df.mapInArrow.call_args.args[0]([]))

    return run


def test_encoder_is_reused_within_step_and_evicted_by_next_step(run_task):
    vocabulary = Vocabulary.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), end_id=2
    )
    encoder_refs = []

    def encode(batches):
        encoder_refs.append(weakref.ref(encoder_for(vocabulary)))
        yield [[1]]

    run_task(encode)
    run_task(encode)
    assert encoder_refs[0]() is encoder_refs[1]() is not None
    make_text_udf(lengths, "long").func(pa.array(["text"]))
    gc.collect()
    assert encoder_refs[0]() is None


def test_unused_arrow_memory_is_released_after_processing(run_task, monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)

    def process_batches(batches):
        yield [[1]]
        pool.reset_mock()

    def process_texts(texts):
        pool.reset_mock()
        return lengths(texts)

    run_task(process_batches)
    pool.release_unused.assert_called_once()
    make_text_udf(process_texts, "long").func(pa.array(["text"]))
    pool.release_unused.assert_called_once()

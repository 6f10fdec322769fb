from __future__ import annotations

import os
import random
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from seatwise.errors import InputError, JobError, OutputError
from seatwise.llm import tokenizing
from seatwise.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_tokens,
    write_tokens,
)
from seatwise.llm.tokenizing import Encoder, Vocabulary, encoder_for
from seatwise.llm.words import Words
from tests.llm.corpus import documents, generate_text

WORD_TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
BYTE_TOKENIZER_PATH = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    "\xa0",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "a",
    "B",
    "7",
    ".",
    "😀",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(WORD_TOKENIZER_PATH, end_id=2, by_word=True)


@pytest.fixture(scope="module")
def by_letters():
    return Vocabulary.from_file(
        WORD_TOKENIZER_PATH, end_id=2, by_word=True, by_letters=True
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORD_TOKENIZER_PATH)


def ids_of(tokenizer, text, end_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_by_word_matches_full_text_encoding(vocabulary, tokenizer, texts):
    counts, ids = encoder_for(vocabulary).encode([text.encode() for text in texts])
    expected = [ids_of(tokenizer, text) for text in texts]
    assert (counts.tolist(), ids.tolist()) == (
        list(map(len, expected)),
        sum(expected, []),
    )


def test_cache_eviction_preserves_token_ids(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 2000)
    rng = random.Random(1)
    encoder = Encoder(vocabulary)
    for text in (generate_text(rng, 100) for _ in range(6)):
        assert encoder.encode([text.encode()])[1].tolist() == ids_of(tokenizer, text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_STRINGS, *",;:!?é語\u0958"])).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_encoding_by_letters_matches_full_text_encoding(by_letters, tokenizer, texts):
    counts, ids = encoder_for(by_letters).encode([text.encode() for text in texts])
    expected = [ids_of(tokenizer, text) for text in texts]
    assert (counts.tolist(), ids.tolist()) == (
        list(map(len, expected)),
        sum(expected, []),
    )


def test_punctuation_after_low_code_points_preserves_token_ids(by_letters, tokenizer):
    texts = [
        f"{chr(code_point)}, a{chr(code_point)}.b:{chr(code_point)}"
        for code_point in range(0x1000)
    ]
    counts, ids = Encoder(by_letters).encode([text.encode() for text in texts])
    actual = [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == [ids_of(tokenizer, text) for text in texts]


def test_word_is_encoded_once_regardless_of_trailing_punctuation(by_letters, tokenizer):
    encoder = Encoder(by_letters)
    tokenizer_spy = encoder._tokenizer = Mock(wraps=tokenizer)
    for text in ("seat, seat.", "seat! seat"):
        assert encoder.encode([text.encode()])[1].tolist() == ids_of(tokenizer, text)
    assert str(tokenizer_spy.mock_calls).count("seat") == 1


def test_short_text_allocation_does_not_grow_with_cache_size(vocabulary):
    encoder = Encoder(vocabulary)
    pool = pa.default_memory_pool()
    encoder.encode([b" ".join(b"%d" % number for number in range(20_000))])
    allocated_before = pool.total_bytes_allocated()
    encoder.encode([b"7 seats"])
    assert pool.total_bytes_allocated() - allocated_before < 100_000


@pytest.mark.parametrize("memory_bytes", [0, 2000, 2**20])
def test_hash_collisions_and_cache_overflow_preserve_token_ids(
    by_letters, tokenizer, monkeypatch, memory_bytes
):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", memory_bytes)
    monkeypatch.setattr(
        Words, "hashes", lambda words: words.lengths.astype(np.uint64) << np.uint64(40)
    )
    rng = random.Random(3)
    encoder = Encoder(by_letters)
    # The invalid UTF-8 is deliberate, synthetic test data.
    for text in [
        b"",
        b"ab" * 3000,
        b"cut\xc3, a.\xff",
        *(generate_text(rng, 100).encode() for _ in range(4)),
    ] * 2:
        assert encoder.encode([text])[1].tolist() == ids_of(
            tokenizer, text.decode(errors="replace")
        )


def test_encoding_by_letters_rejects_tokenizer_without_end_of_word_suffix(tmp_path):
    no_suffix_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    no_suffix_tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    no_suffix_tokenizer.save(str(tmp_path / "unmarked.json"))
    with pytest.raises(JobError, match="run of letters"):
        Vocabulary.from_file(
            str(tmp_path / "unmarked.json"), 2, by_word=True, by_letters=True
        )


@pytest.mark.parametrize(
    "path, end_id, layout",
    [
        (WORD_TOKENIZER_PATH, 2, TokenFileLayout()),
        (WORD_TOKENIZER_PATH, 0, TokenFileLayout(1001, plane_bits=1)),
        (BYTE_TOKENIZER_PATH, 2**32 - 1, TokenFileLayout(300)),
    ],
    ids=["byte planes", "bit planes", "whole texts and wide ids"],
)
def test_files_round_trip_in_id_order(cluster_like, tmp_path, path, end_id, layout):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        (-5, None),
        (-1, ""),
        *((n, generate_text(rng, rng.randint(1, 90))) for n in range(60)),
        (70, generate_text(rng, 30_000)),
    ]
    rows += [(80, "twice"), (80, "twice"), (None, "no id")]
    shuffled_df = documents(cluster_like, rng.sample(rows, len(rows)))
    manifest_df = write_tokens(
        shuffled_df,
        str(tmp_path),
        Vocabulary.from_file(path, end_id, path == WORD_TOKENIZER_PATH),
        layout,
    )

    expected = [ids_of(tokenizer, text, end_id) for _, text in rows]
    actual = read_tokens(cluster_like, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        list(map(len, expected))
    ).tolist()

    *_, last_file = files = manifest_df.orderBy("start").collect()
    with pa.OSFile(str(tmp_path / last_file.file)) as stream:
        assert (
            TokenFile(stream).ids(1500, 2600).tolist()
            == sum(expected, [])[last_file.start + 1500 : last_file.start + 2600]
        )
    assert len(files) == 3 and last_file.n_bytes < 2.5 * last_file.n_tokens


def test_empty_input_writes_no_token_files_and_existing_output_is_not_overwritten(
    spark, tmp_path, vocabulary
):
    assert write_tokens(documents(spark, []), str(tmp_path), vocabulary).collect() == []
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(OutputError):
        write_tokens(documents(spark, []), str(tmp_path), vocabulary)


def test_rejects_invalid_token_files_and_incompatible_tokenizers():
    with pytest.raises(InputError):
        TokenFile(pa.BufferReader(bytes(100)))
    with pytest.raises(JobError):
        Vocabulary.from_file(BYTE_TOKENIZER_PATH, 2, by_word=True)

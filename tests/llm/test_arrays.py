"""The array code inside the tasks, against plain Python."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    slice_by_size,
)
from seatwise.llm.runtime import rebatch_by_text_size, rebatch_by_group
from seatwise.llm.suffix_sort import sort_by_doubling, sort_by_grouping
from seatwise.llm.words import NOT_ALPHANUMERIC, Words

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff"]), max_size=40
).map(b"".join)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(st.lists(repetitive_bytes | st.binary(max_size=30), min_size=1, max_size=6))
def test_lyndon_grouping_sorts_the_suffixes_of_every_string(strings):
    data = b"".join(strings)
    bounds = lengths_to_offsets([len(string) for string in strings])
    expected = [
        at
        for start, end in pairwise(bounds)
        for at in sorted(range(start, end), key=lambda i: data[i:end])
    ]
    assert sort_by_grouping(np.frombuffer(data, np.uint8), bounds).tolist() == expected


def test_lyndon_grouping_on_a_worked_example():
    suffixes = sort_by_grouping(
        np.frombuffer(b"mississippi", np.uint8), np.array([0, 11])
    )
    assert suffixes.tolist() == [10, 7, 4, 1, 0, 9, 8, 6, 3, 5, 2]


@no_deadline
@given(repetitive_bytes, st.sampled_from([1, 10**6]))
def test_prefix_doubling_sorts_suffixes(data, scale):
    symbols = np.frombuffer(data, np.uint8).astype(np.int64) * scale
    assert sort_by_doubling(symbols).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@no_deadline
@given(
    st.lists(
        st.text("aB é\n\t\0.,x" + "y" * 8, max_size=90)
        | st.text("xy", min_size=30, max_size=36),
        max_size=6,
    )
)
def test_words_are_those_of_the_pattern_and_hash_alike_only_if_equal(texts):
    encoded = [text.encode() for text in texts]
    words = Words.of(encoded, NOT_ALPHANUMERIC)
    expected = [re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()) for text in encoded]
    strings = words.strings().to_pylist()
    assert [strings[start:end] for start, end in pairwise(words.bounds)] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


def test_slices_respect_the_limit_but_never_drop_a_row():
    assert list(slice_by_size(np.array([3, 3, 9, 1, 0]), 6)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_blobs_read_back_from_a_sliced_column():
    bounds, values = from_binary_array(
        to_binary_array(np.array([0, 2, 2, 5]), np.arange(5, dtype=np.uint32))[1:],
        np.uint32,
    )
    assert (bounds.tolist(), values.tolist()) == ([0, 0, 3], [2, 3, 4])


@no_deadline
@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 7))
def test_recut_batches_do_not_depend_on_how_rows_arrive(keys, batch_rows):
    keys = sorted(keys)
    texts = ["x" * 200 * key for key in keys]
    table = pa.table(
        {"key": pa.array(keys, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_rows), "key")
    ]
    assert sum(groups, []) == keys and all(
        one[-1] != other[0] for one, other in pairwise(groups)
    )
    assert list(rebatch_by_text_size(table.to_batches(batch_rows), 1000)) == list(
        rebatch_by_text_size(table.to_batches(), 1000)
    )

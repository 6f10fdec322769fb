"""Encoding texts with a published vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seatwise.errors import JobError
from seatwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
)
from seatwise.llm.word_memory import WordCache
from seatwise.llm.words import Words
from seatwise.llm.worker_memory import step_cache

MEMORY_BYTES = 80 * 2**20
_WORDS_PER_CALL = 2000
_IS_PUNCTUATION = bytes(code in b".,;:!?" for code in range(256))
_END_OF_CYRILLIC = 0x500
_PROBE_TEXT = "It's  a\tTest,\n of 12 words . "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, and the id that ends every document.

    ``by_word`` states that the tokenizer drops white space and never looks across it. Each distinct word is
    then encoded only once, which gives the same ids several times faster.

    ``by_letters`` states in addition that it starts afresh at punctuation after a letter, and that the last token
    of every run of letters carries its end-of-word suffix. A word is then the same one whatever mark follows it,
    and words of letters are encoded without the cost of tracking offsets.
    """

    definition: str
    end_id: int
    by_word: bool = False
    by_letters: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False, by_letters: bool = False
    ) -> Vocabulary:
        vocabulary = cls(Path(path).read_text("utf-8"), end_id, by_word, by_letters)
        if by_word:
            tokenizer = Tokenizer.from_str(vocabulary.definition)
            apart = tokenizer.encode(
                _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
            )
            if apart.ids != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
                raise JobError(
                    f"{path} encodes white space, so it cannot be applied word by word"
                )
            if by_letters:
                pieces = (
                    _split_at_punctuation(Words.of([_PROBE_TEXT.encode()], lower=False))
                    .strings()
                    .to_pylist()
                )
                parted = tokenizer.encode(
                    b" ".join(pieces).decode(), add_special_tokens=False
                )
                if (
                    parted.ids != apart.ids
                    or not _build_end_of_word_mask(tokenizer).any()
                ):
                    raise JobError(
                        f"{path} does not mark the end of each run of letters"
                    )
        return vocabulary


class Encoder:
    """Encodes chunks of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = WordCache(MEMORY_BYTES)
        self._ends_word = (
            _build_end_of_word_mask(self._tokenizer) if vocabulary.by_letters else None
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids in order, end ids included."""
        bounds, ids = (
            self._encode_words(texts)
            if self._vocabulary.by_word
            else self._encode_whole(texts)
        )
        return np.diff(bounds) + 1, np.insert(ids, bounds[1:], self._vocabulary.end_id)

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return lengths_to_offsets([len(part) for part in ids]), np.concatenate(ids)

    def _encode_words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts, lower=False)
        if self._vocabulary.by_letters:
            words = _split_at_punctuation(words)
        coded = words.strings().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        examples = np.empty(len(coded.dictionary), np.int64)
        examples[codes] = np.arange(len(codes))
        hashes = replace(
            words, starts=words.starts[examples], lengths=words.lengths[examples]
        ).hashes()
        bounds, ids = from_binary_array(
            self._memory.ids_of(coded.dictionary, hashes, self._encode_new), np.uint32
        )
        counts = np.diff(bounds)[codes]
        return (
            lengths_to_offsets(counts)[words.bounds],
            ids[concat_ranges(bounds[codes], counts)],
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        parts = [
            self._encode_some(words[at : at + _WORDS_PER_CALL])
            for at in range(0, len(words), _WORDS_PER_CALL)
        ]
        return pa.chunked_array(parts, pa.large_binary()).combine_chunks()

    def _encode_some(self, words: pa.Array) -> pa.Array:
        strings = np.array(
            [
                word.decode(errors="replace")
                for word in words.to_numpy(zero_copy_only=False)
            ],
            object,
        )
        if not self._vocabulary.by_letters:
            return self._encode_apart(strings.tolist())
        mixed = ~np.fromiter(map(str.isalpha, strings), bool)
        parts = [
            self._encode_joined(strings[~mixed].tolist()),
            self._encode_apart(strings[mixed].tolist()),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(mixed, kind="stable"))
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Each word of letters has at least one end. As many ends as words means that each has exactly one."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary_array(np.append(0, ends), ids)
            if len(ends) == len(words)
            else self._encode_apart(words)
        )

    def _encode_apart(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(bounds, np.array(encoding.ids, np.uint32))


@step_cache
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all the encoding tasks that a Python worker runs in a row."""
    return Encoder(vocabulary)


def _split_at_punctuation(words: Words) -> Words:
    """Start a new word at every punctuation mark that follows a letter."""
    data = np.frombuffer(words.data, np.uint8)
    marks = np.flatnonzero(np.frombuffer(words.data.translate(_IS_PUNCTUATION), bool))
    cuts = marks[_build_letter_ending_mask()[data[marks - 2], data[marks - 1]]]
    next_word = np.searchsorted(words.starts, cuts)
    starts = np.insert(words.starts, next_word, cuts)
    ends = np.insert(words.starts + words.lengths, next_word - 1, cuts)
    bounds = words.bounds + np.searchsorted(next_word, words.bounds, "right")
    return replace(words, starts=starts, lengths=ends - starts, bounds=bounds)


@cache
def _build_letter_ending_mask() -> np.ndarray:
    """Whether two bytes end in a Latin, Greek or Cyrillic letter. İ is left out: in lower case its dot joins a mark."""
    endings = np.zeros((256, 256), bool)
    for letter in map(chr, range(_END_OF_CYRILLIC)):
        if letter.isalpha() and letter.lower().isalpha():
            *lead, last = letter.encode()
            endings[lead or slice(None), last] = True
    return endings


def _build_end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """For each id, whether its token carries the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ids = tokenizer.get_vocab()
    ends = np.zeros(max(ids.values()) + 1, bool)
    ends[
        [number for token, number in ids.items() if suffix and token.endswith(suffix)]
    ] = True
    return ends

"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission scores come from its affixes, character n-grams and lexicon membership. Learned transition
weights model adjacent labels, and forward-backward computes each word's marginal probabilities. These
determine the language spans of code-switched text and the document-level language.

Labels exist only at document level, so the CRF is trained on synthetic sequences that concatenate segments of
different documents, where each word's language is known. Inference is a single pass with no shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from seatwise.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_A,
    MIX_B,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from seatwise.llm.learning import Parameters, adam, softmax
from seatwise.llm.runtime import materialize, make_text_udf, to_utf8_bytes

UNDETERMINED = "und"

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_CHUNK_BYTES = 4 * 2**20
_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. Samples up to ``max_documents`` texts per language, and ``excerpt_bytes`` from each."""

    max_documents: int = 600
    excerpt_bytes: int = 1000
    lexicon_words: int = 500
    longest_stretch: int = 24
    stretches_per_sequence: int = 3
    sequences_per_step: int = 96
    steps: int = 150
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicons: list[pa.Array]
    weights: Parameters

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` (the expected fraction of words in that language) and ``spans``.

        A span is a run of words with the same predicted language. Offsets are in code points, end-exclusive.
        """
        return_type = "lang string, score double, spans array<struct<lang: string, start: long, end: long>>"
        return make_text_udf(
            self._identify,
            return_type,
            _CHUNK_BYTES // max(1, len(self.languages) // 4),
        )(text)

    def _identify(self, texts: list[bytes]) -> pa.Array:
        words = _LetterWords(texts)
        emissions = softmax(
            _score_words(
                self.weights,
                *_extract_features(words.distinct, self.lexicons),
                len(words.distinct),
            )
        )
        sequences = PackedSequences(words.bounds)
        marginals = sequences.forward_backward(
            emissions[words.index[sequences.order]], np.exp(self.weights["transitions"])
        )[0]
        text_ids = offsets_to_segment_ids(words.bounds)
        word_counts = np.diff(words.bounds)
        packed_text_ids = text_ids[sequences.order]
        expected_counts = np.column_stack(
            [np.bincount(packed_text_ids, column, len(texts)) for column in marginals.T]
        )

        language_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=1)[sequences.place]
        run_offsets = find_run_offsets(text_ids, labels)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        spans = to_struct_array(
            lang=language_names.take(labels[first]),
            start=words.start[first],
            end=words.end[last],
        )
        return to_struct_array(
            lang=language_names.take(
                np.where(
                    word_counts > 0, expected_counts.argmax(axis=1), len(self.languages)
                )
            ),
            score=(expected_counts.max(axis=1) / np.maximum(word_counts, 1)).round(9),
            spans=to_list_array(np.searchsorted(run_offsets, words.bounds), spans),
        )


def fit_languages(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Texts are deduplicated. With no usable training rows, the model predicts ``und`` for every text.
    """
    candidates = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    candidates = candidates.withColumn(
        "draw", shiftrightunsigned(xxhash64("text", lit(settings.seed)), 11) / 2.0**53
    )
    sampled_keys = _sample_per_language(
        materialize(candidates.select("lang", "draw").distinct(), "draws"),
        settings.max_documents,
    )
    excerpt_udf = make_text_udf(
        lambda texts: pa.array(
            [_extract_excerpt(t, settings.excerpt_bytes) for t in texts]
        ),
        "string",
    )
    sample = (
        candidates.join(broadcast(sampled_keys), ["lang", "draw"])
        .select("lang", "draw", excerpt_udf("text").alias("text"))
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    return _train(
        _LetterWords(to_utf8_bytes(sample["text"])), sample["lang"].to_numpy(), settings
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``identify`` for every row, including duplicates and null ids.

    Null texts and texts with no letters get ``und`` with a score of 0. Each text is processed as one sequence,
    regardless of length. Ties are broken by language name, in ascending order.
    """
    return documents.select("doc_id", model.identify("text").alias("language")).select(
        "doc_id", "language.*"
    )


class PackedSequences:
    """Word sequences packed in time-major order, longest first, so that each time step is a contiguous slice."""

    def __init__(self, bounds: np.ndarray) -> None:
        lengths = np.diff(bounds)
        sequence_ids = offsets_to_segment_ids(bounds)
        time_steps = np.arange(len(sequence_ids)) - bounds[sequence_ids]
        step_offsets = lengths_to_offsets(np.bincount(time_steps))
        self.place = (
            step_offsets[time_steps]
            + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
        )
        self.order = np.empty_like(self.place)
        self.order[self.place] = np.arange(len(sequence_ids))
        offsets = step_offsets.tolist()
        self._steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(offsets, offsets[1:], offsets[2:], strict=False)
        ]

    def forward_backward(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's marginals and forward message.

        Input and output rows are in packed ``order``. Factors are in linear space, not log space.
        """
        ones = np.ones_like(transitions)
        forward = emissions / (emissions @ ones)
        for previous, current in self._steps:
            message = forward[previous].dot(transitions) * emissions[current]
            forward[current] = message / message.dot(ones)
        backward = np.ones_like(emissions)
        reverse_transitions = transitions.T.copy()
        for previous, current in reversed(self._steps):
            message = (backward[current] * emissions[current]).dot(reverse_transitions)
            backward[previous] = message / message.dot(ones)
        backward *= forward
        backward /= backward @ ones
        return backward, forward

    def expected_transitions(
        self, marginals: np.ndarray, forward: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return the expected transition count for each pair of languages."""
        counts = np.zeros_like(transitions)
        for previous, current in self._steps:
            counts += forward[previous].T @ (
                marginals[current] / (forward[previous] @ transitions)
            )
        return counts * transitions


class _LetterWords:
    """Lowercased words, dictionary-encoded as indexes into ``distinct``.

    A word is a run of letters and combining marks that contains at least one letter.
    """

    def __init__(self, texts: list[bytes]) -> None:
        decoded_texts = [text.decode(errors="replace") for text in texts]
        code_points = np.frombuffer(
            "\n".join(["", *decoded_texts, ""]).encode("utf-32-le"), np.uint32
        )
        category_table, lowercase_table = _build_character_tables()
        categories = category_table[code_points]
        is_word_char = categories > 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
        encoded = to_binary_array(
            lengths_to_offsets(boundaries[1::2] - boundaries[::2]),
            lowercase_table[code_points[is_word_char]],
        ).dictionary_encode()
        has_letter = np.maximum.reduceat(categories, boundaries[::2]) == _LETTER
        start = boundaries[::2][has_letter]
        end = boundaries[1::2][has_letter]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in decoded_texts])
        self.distinct = encoded.dictionary
        self.index = encoded.indices.to_numpy()[has_letter]
        self.bounds = np.searchsorted(start, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(self.bounds))
        self.start = start - base_offsets
        self.end = end - base_offsets


def _sample_per_language(candidates: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows per language, prefiltering to about twice that to avoid sorting all its rows."""
    language_counts = broadcast(candidates.groupBy("lang").count())
    prefiltered = candidates.join(language_counts, "lang").filter(
        col("draw") * col("count") < 2 * limit + 20
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        prefiltered.withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .select("lang", "draw")
    )


def _extract_features(
    words: pa.Array, lexicons: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word and feature ids for hashed n-grams, prefixes, suffixes and lexicon matches."""
    bounds, code_points = from_binary_array(words, np.uint32)
    char_to_word = offsets_to_segment_ids(bounds)
    lengths = np.diff(bounds)
    remaining_chars = bounds[1:][char_to_word] - np.arange(len(code_points))
    word_ids = []
    feature_ids = []
    ngrams = np.zeros(len(code_points), np.uint64)
    for n in range(1, _MAX_NGRAM_LENGTH + 1):
        ngrams = (ngrams + np.roll(code_points, 1 - n)) * GOLDEN_GAMMA
        in_bounds = remaining_chars >= n
        eligible_ids = np.flatnonzero(lengths >= n)
        hashes = [
            ngrams[in_bounds],
            ngrams[bounds[eligible_ids]] * MIX_A,
            ngrams[bounds[eligible_ids + 1] - n] * MIX_B,
        ]
        word_ids += [char_to_word[in_bounds], eligible_ids, eligible_ids]
        feature_ids += [
            (values >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
            for values in hashes
        ]
    for lexicon_id, lexicon in enumerate(lexicons):
        word_ids.append(
            np.flatnonzero(pc.is_in(words, lexicon).to_numpy(zero_copy_only=False))
        )
        feature_ids.append(np.full(len(word_ids[-1]), 2**_FEATURE_BITS + lexicon_id))
    return np.concatenate(word_ids), np.concatenate(feature_ids)


def _score_words(
    weights: Parameters, word_ids: np.ndarray, feature_ids: np.ndarray, n_words: int
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(word_ids, row[feature_ids], n_words)
            for row in weights["features"]
        ]
    )


def _train(
    words: _LetterWords, text_languages: np.ndarray, settings: LanguageSettings
) -> LanguageModel:
    word_counts = np.diff(words.bounds)
    nonempty_text_ids = np.flatnonzero(word_counts)
    if not len(nonempty_text_ids):
        zero_weights = {
            "features": np.zeros((1, 2**_FEATURE_BITS)),
            "transitions": np.zeros((1, 1)),
        }
        return LanguageModel([UNDETERMINED], [], zero_weights)
    languages, text_labels = np.unique(text_languages, return_inverse=True)
    n_languages = len(languages)
    labels = np.repeat(text_labels, word_counts)
    lexicons = [
        _build_lexicon(words, labels == label, settings.lexicon_words)
        for label in range(n_languages)
    ]
    rng = np.random.default_rng(settings.seed)

    def compute_gradients(weights: Parameters) -> Parameters:
        """Return the negative log-likelihood gradient (expected minus observed counts) on a synthetic minibatch."""
        text_ids = rng.choice(
            nonempty_text_ids,
            settings.sequences_per_step * settings.stretches_per_sequence,
        )
        lengths = np.minimum(
            rng.integers(1, settings.longest_stretch + 1, len(text_ids)),
            word_counts[text_ids],
        )
        positions = concat_ranges(
            words.bounds[text_ids] + rng.integers(word_counts[text_ids] - lengths + 1),
            lengths,
        )
        bounds = lengths_to_offsets(lengths)[:: settings.stretches_per_sequence]
        successors = np.delete(np.arange(len(positions)), bounds[:-1])
        observed = np.bincount(
            labels[positions[successors - 1]] * n_languages
            + labels[positions[successors]],
            minlength=n_languages**2,
        )

        sequences = PackedSequences(bounds)
        transitions = np.exp(weights["transitions"])
        positions = positions[sequences.order]
        word_ids, feature_ids = _extract_features(
            words.distinct.take(words.index[positions]), lexicons
        )
        emissions = softmax(
            _score_words(weights, word_ids, feature_ids, len(positions))
        )
        marginals, forward = sequences.forward_backward(emissions, transitions)
        errors = marginals - np.eye(n_languages)[labels[positions]]
        return {
            "features": np.array(
                [
                    np.bincount(
                        feature_ids, row[word_ids], 2**_FEATURE_BITS + n_languages
                    )
                    for row in errors.T
                ]
            ),
            "transitions": sequences.expected_transitions(
                marginals, forward, transitions
            )
            - observed.reshape(n_languages, -1),
        }

    initial_weights = {
        "features": np.zeros((n_languages, 2**_FEATURE_BITS + n_languages)),
        "transitions": np.zeros((n_languages, n_languages)),
    }
    fitted_weights = adam(
        initial_weights, compute_gradients, settings.steps, settings.learning_rate
    )
    return LanguageModel(languages.tolist(), lexicons, fitted_weights)


def _build_lexicon(
    words: _LetterWords, language_mask: np.ndarray, max_words: int
) -> pa.Array:
    """Return a language's most frequent words, excluding those that occur only once."""
    counts = np.bincount(words.index[language_mask], minlength=len(words.distinct))
    top_word_ids = np.argsort(-counts, kind="stable")[:max_words]
    return words.distinct.take(top_word_ids[counts[top_word_ids] > 1])


def _extract_excerpt(text: bytes, max_bytes: int) -> str:
    start = zlib.crc32(text) % max(1, len(text) - max_bytes + 1)
    return text[start : start + max_bytes].decode(errors="ignore")


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each code point to its category (letter, mark or other) and its lowercase form."""
    category_ids = {"L": _LETTER, "M": _MARK}
    code_points = range(sys.maxunicode + 1)
    category_table = np.fromiter(
        (
            category_ids.get(unicodedata.category(chr(code))[0], 0)
            for code in code_points
        ),
        np.uint8,
    )
    lowercase_table = np.arange(len(category_table), dtype=np.uint32)
    word_chars = np.flatnonzero(category_table)
    lowercase_table[word_chars] = [ord(chr(code).lower()[0]) for code in word_chars]
    return category_table, lowercase_table

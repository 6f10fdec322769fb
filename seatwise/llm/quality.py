"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Every passage is encoded, a gated attention
network weights the encodings, and a logistic unit scores their weighted mean, so a few informative passages can
determine the score of a long document. Features are extracted on the executors, the network is trained on a
bounded sample of bags, and scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from seatwise.llm.arrays import (
    MIX_A,
    MIX_B,
    to_binary_array,
    to_struct_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from seatwise.llm.learning import Parameters, adam
from seatwise.llm.runtime import select_id_and_text, make_text_udf
from seatwise.llm.words import Words

MIN_QUALITY_SCORE = 0.3

# Byte classes for the bigram features. All remaining bytes fall into one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,",
    b"!?:;",
    bytes(range(128, 256)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4


@dataclass(frozen=True)
class QualitySettings:
    """Training uses at most ``max_documents`` labelled bags of up to ``max_bag`` instances, regardless of corpus size.

    If a training document has more passages, adjacent ones are averaged so that all of its text contributes.
    These limits do not apply to scoring.
    """

    passage_bytes: int = 512
    max_documents: int = 8000
    max_bag: int = 24
    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 800
    bags_per_step: int = 96
    learning_rate: float = 0.02
    penalty: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    weights: Parameters
    centre: np.ndarray
    passage_bytes: int

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (0 to 1), ``n_passages``, and the highest-attention passage and its weight."""
        return_type = (
            "score double, n_passages long, top_passage long, top_attention double"
        )
        return make_text_udf(self._assess, return_type)(text)

    def _assess(self, texts: list[bytes]) -> pa.Array:
        bag_offsets, features = extract_passage_features(texts, self.passage_bytes)
        activations = forward(self.weights, features - self.centre, bag_offsets)
        top_indices = np.lexsort(
            (-activations["attention"], offsets_to_segment_ids(bag_offsets))
        )[bag_offsets[:-1]]
        return to_struct_array(
            score=activations["score"].round(9),
            n_passages=np.diff(bag_offsets),
            top_passage=top_indices - bag_offsets[:-1],
            top_attention=activations["attention"][top_indices].round(9),
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Labels with a null id, a null value or no matching document are ignored, and multiple labels for an id are
    averaged. Documents are deduplicated by id. With no training data, the model scores every text 0.5.
    """
    documents = select_id_and_text(documents)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
        .join(documents, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
        .limit(settings.max_documents)
    )
    bag_udf = make_text_udf(
        lambda texts: _build_training_bags(texts, settings), "binary"
    )
    examples = (
        documents.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "target", bag_udf("text").alias("bag"))
        .groupBy("doc_id", "target")
        .agg(F.max("bag").alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    offsets, values = from_binary_array(examples["bag"], np.float16)
    return _train(
        values.reshape(-1, NUM_FEATURES),
        offsets // NUM_FEATURES,
        examples["target"].to_numpy(),
        settings,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the ``assess`` fields for every row, including duplicates and rows with a null id.

    A null or empty text is treated as one empty passage, and long texts are not truncated. Attention ties go to
    the first passage. Empty input returns no rows, and other columns are ignored.
    """
    return documents.select("doc_id", model.assess("text").alias("quality")).select(
        "doc_id", "quality.*"
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return documents.filter(model.assess("text")["score"] >= min_score)


def extract_passage_features(
    texts: list[bytes], passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of up to ``passage_bytes`` and return bag offsets and passage features.

    The features are the relative frequencies of byte-class bigrams, word lengths and hashed words, three
    repetition metrics, and the passage length.
    """
    text_sizes = np.array([len(text) + 1 for text in texts])
    bag_sizes = -(-text_sizes // passage_bytes)
    bag_offsets = lengths_to_offsets(bag_sizes)
    bag_ids = offsets_to_segment_ids(bag_offsets)
    num_passages = bag_offsets[-1]
    positions = np.arange(num_passages) - bag_offsets[bag_ids]
    lengths = (positions + 1) * text_sizes[bag_ids] // bag_sizes[
        bag_ids
    ] - positions * text_sizes[bag_ids] // bag_sizes[bag_ids]
    byte_passage_ids = np.repeat(np.arange(num_passages), lengths)

    def histogram(
        passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    words = Words.of(texts)
    byte_classes = np.frombuffer(
        b"\n".join([b"", *texts, b""]).translate(_BYTE_TO_CLASS), np.uint8
    )
    word_passage_ids = byte_passage_ids[words.starts - 1]
    hashes = words.hashes()
    passage_word_keys = hashes + word_passage_ids.view(np.uint64)
    bag_word_keys = hashes + bag_ids[word_passage_ids].view(np.uint64)
    trigrams = (
        bag_word_keys[:-2] * MIX_A + bag_word_keys[1:-1] * MIX_B + bag_word_keys[2:]
    )
    word_features = np.column_stack(
        [
            histogram(
                word_passage_ids,
                np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
                _WORD_LENGTH_BINS,
            ),
            histogram(
                word_passage_ids,
                hashes.view(np.int64) & (_WORD_BUCKETS - 1),
                _WORD_BUCKETS,
            ),
            np.bincount(
                word_passage_ids[1:][passage_word_keys[1:] == passage_word_keys[:-1]],
                minlength=num_passages,
            ),
            np.bincount(
                word_passage_ids[_is_duplicated(passage_word_keys)],
                minlength=num_passages,
            ),
            np.bincount(
                word_passage_ids[2:][_is_duplicated(trigrams)], minlength=num_passages
            ),
        ]
    )
    normalized_features = [
        histogram(
            byte_passage_ids,
            byte_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes[1:],
            _NUM_BYTE_CLASSES**2,
        )
        / lengths[:, None],
        word_features
        / np.maximum(np.bincount(word_passage_ids, minlength=num_passages), 1)[:, None],
        lengths / passage_bytes,
    ]
    return bag_offsets, np.sqrt(np.column_stack(normalized_features))


def forward(
    weights: Parameters, features: np.ndarray, bag_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Run the forward pass and return all activations, from the ``encoded`` passages to each bag's ``score``."""
    bag_ids = offsets_to_segment_ids(bag_offsets)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    relevance = (content * gate) @ weights["relevance"]
    attention = np.exp(
        relevance - np.maximum.reduceat(relevance, bag_offsets[:-1])[bag_ids]
    )
    attention /= np.add.reduceat(attention, bag_offsets[:-1])[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets[:-1])
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return dict(
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        score=score,
    )


def compute_gradients(
    weights: Parameters,
    features: np.ndarray,
    bag_offsets: np.ndarray,
    targets: np.ndarray,
) -> Parameters:
    """Return the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, features, bag_offsets
    ).values()
    bag_ids = offsets_to_segment_ids(bag_offsets)
    d_logit = (score - targets) / len(targets)
    d_pooled = np.outer(d_logit, weights["output"])[bag_ids]
    d_relevance = attention * ((encoded - pooled[bag_ids]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_relevance, weights["relevance"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_input = d_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ d_input,
        "encoder_bias": d_input.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "relevance": (content * gate).T @ d_relevance,
        "output": pooled.T @ d_logit,
        "output_bias": d_logit.sum(keepdims=True),
    }


def _train(
    features: np.ndarray,
    bag_offsets: np.ndarray,
    targets: np.ndarray,
    settings: QualitySettings,
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    hidden_units = settings.hidden_units
    attention_units = settings.attention_units
    weights = {
        "encoder": rng.normal(0, 0.3, (NUM_FEATURES, hidden_units)),
        "encoder_bias": np.zeros(hidden_units),
        "content": rng.normal(0, hidden_units**-0.5, (hidden_units, attention_units)),
        "gate": rng.normal(0, hidden_units**-0.5, (hidden_units, attention_units)),
        "relevance": rng.normal(0, attention_units**-0.5, attention_units),
        "output": np.zeros(hidden_units),
        "output_bias": np.zeros(1),
    }
    if not len(targets):
        return QualityModel(weights, np.zeros(NUM_FEATURES), settings.passage_bytes)
    feature_means = features.mean(axis=0, dtype=np.float64)
    bag_sizes = np.diff(bag_offsets)
    weight_decay = {
        name: 0 if name.endswith("bias") else settings.penalty / len(targets)
        for name in weights
    }

    def compute_minibatch_gradients(params: Parameters) -> Parameters:
        batch_indices = rng.integers(len(targets), size=settings.bags_per_step)
        inputs = (
            features[
                concat_ranges(bag_offsets[batch_indices], bag_sizes[batch_indices])
            ]
            - feature_means
        )
        gradients = compute_gradients(
            params,
            inputs,
            lengths_to_offsets(bag_sizes[batch_indices]),
            targets[batch_indices],
        )
        return {
            name: gradient + weight_decay[name] * params[name]
            for name, gradient in gradients.items()
        }

    fitted_weights = adam(
        weights, compute_minibatch_gradients, settings.steps, settings.learning_rate
    )
    return QualityModel(fitted_weights, feature_means, settings.passage_bytes)


def _build_training_bags(texts: list[bytes], settings: QualitySettings) -> pa.Array:
    bag_offsets, features = extract_passage_features(texts, settings.passage_bytes)
    bag_sizes = np.diff(bag_offsets)
    capped_sizes = np.minimum(bag_sizes, settings.max_bag)
    capped_offsets = lengths_to_offsets(capped_sizes)
    bag_ids = offsets_to_segment_ids(capped_offsets)
    starts = (
        bag_offsets[bag_ids]
        + (np.arange(capped_offsets[-1]) - capped_offsets[bag_ids])
        * bag_sizes[bag_ids]
        // capped_sizes[bag_ids]
    )
    instances = (
        np.add.reduceat(features, starts)
        / np.diff(starts, append=len(features))[:, None]
    )
    return to_binary_array(
        capped_offsets * NUM_FEATURES, instances.astype(np.float16).ravel()
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    pair_starts = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

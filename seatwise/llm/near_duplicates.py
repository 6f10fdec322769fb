"""Near-duplicate detection based on the Jaccard similarity of word shingles, using SetSketch.

1. Compute a sketch and a digest of each document's shingle set in one pass. Deduplicate identical sets.
2. Bucket the distinct sets by LSH bands of their registers. Within a bucket, a joint likelihood test filters out
   clearly dissimilar pairs. The connected components of the remaining pairs are the candidate groups.
3. Fetch texts for the candidates only, and verify matches within each group on the full shingle sets.

Every match is therefore exact. A pair right at the threshold is missed with a probability of about ``miss_rate``,
and more similar pairs far less often. Words are split on ASCII whitespace, A to Z are lowercased, and each
shingle is represented by its 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from seatwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    offsets_to_segment_ids,
    find_run_offsets,
    mix64,
    slice_by_size,
)
from seatwise.llm.linking import UnionFind, link_within_groups
from seatwise.llm.runtime import (
    CHUNK_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    materialize,
    rebatch_by_text_size,
    to_utf8_bytes,
)
from seatwise.llm.set_sketch import (
    NUM_REGISTERS,
    JointLikelihood,
    choose_lsh_bands,
    build_set_sketches,
)
from seatwise.llm.words import Words
from seatwise.session import broadcast_if_small

_SKETCH_SCHEMA = "doc_id long, text_hash long, n_bytes long, n_shingles long, set_digest binary, registers binary"
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_MAX_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityRules:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    A task compares two blocks at a time. Each block is limited to roughly ``block_sketches`` sketches, or to
    roughly ``block_documents`` documents or ``block_bytes`` bytes when comparing texts.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    block_sketches: int = 4000
    block_documents: int = 1000
    block_bytes: int = 4 * 2**20


def group_near_duplicates(
    documents: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, text_hash, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component. A text shorter than a shingle forms a
    single shingle, and long texts are not truncated. Rows with a null id, a null text or no words match nothing
    and are kept. Duplicate rows get the same result. Different texts that share an id may merge their groups.
    """
    texts = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    sketches = materialize(
        map_batches(texts, partial(_sketch_batches, rules), _SKETCH_SCHEMA), "sketches"
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representative = F.min(
        struct(
            col("doc_id").alias("node"),
            "text_hash",
            "n_bytes",
            "n_shingles",
            "registers",
        )
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("set_digest")
        .agg(representative.alias("first"))
        .select("set_digest", "first.*"),
        "sets",
    )

    components = _verify_candidates(
        _find_candidate_groups(distinct_sets, rules), distinct_sets, texts, rules
    )
    joined = sketches.join(
        distinct_sets.select("set_digest", "node"), "set_digest", "left"
    ).join(components, "node", "left")
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "node", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        *_ROW_KEY_COLUMNS,
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each group, preserving all columns.

    ``dropDuplicates`` runs only on rows with a duplicate key. The other rows need no shuffle if the duplicate keys
    are small enough to broadcast, and one shuffle otherwise.
    """
    key_counts = (
        group_near_duplicates(documents, rules)
        .groupBy(struct(*_ROW_KEY_COLUMNS).alias("key"), "kept")
        .count()
    )
    duplicates = materialize(
        key_counts.filter(~col("kept") | (col("count") > 1)).drop("count"), "duplicates"
    )
    join_key = struct(col("doc_id").cast("long"), xxhash64(col("text").cast("string")))
    keyed_rows = documents.select(struct("*").alias("row"), join_key.alias("key"))
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicates.select("key")), "key", "left_anti"
    )
    if not (repeated_keys := duplicates.filter("kept")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_rows.join(repeated_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words.of(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], shingle_words), 0)
    shingles = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles *= GOLDEN_GAMMA
        shingles += padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    starts = words.bounds[:-1] + shingle_words * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(starts, counts, strict=True)
    )
    return [values[find_run_offsets(values)[:-1]] for values in sorted_shingles]


def _sketch_batches(rules: SimilarityRules, batches: Batches) -> Iterator[list]:
    for rows in rebatch_by_text_size(batches):
        shingle_sets = build_shingle_sets(
            to_utf8_bytes(rows["text"]), rules.shingle_words
        )
        sizes = [len(values) for values in shingle_sets]
        registers = build_set_sketches(
            lengths_to_offsets(sizes), np.concatenate(shingle_sets)
        )
        digests = [xxhash.xxh3_128_digest(values) for values in shingle_sets]
        blobs = to_binary_array(
            np.arange(len(shingle_sets) + 1) * NUM_REGISTERS, registers.ravel()
        )
        yield [
            rows["doc_id"],
            rows["text_hash"],
            pc.binary_length(rows["text"]),
            sizes,
            digests,
            blobs,
        ]


def _find_candidate_groups(
    distinct_sets: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return ``node`` and ``group`` for each set whose sketch is a candidate match for another set."""
    num_bands, band_width = choose_lsh_bands(rules.min_percent / 100, rules.miss_rate)
    buckets = [
        xxhash64(lit(n), substring("registers", 1 + 2 * band_width * n, 2 * band_width))
        for n in range(num_bands)
    ]
    load = lit(1 / rules.block_sketches).alias("load")
    members = distinct_sets.select(
        explode(array(*buckets)).alias("group"), "node", load
    )
    links = link_within_groups(
        members,
        distinct_sets.select("node", "n_shingles", "registers"),
        partial(_union_candidates, rules),
    )
    return links.union(links.select("root", "root").distinct()).toDF("node", "group")


def _verify_candidates(
    candidate_groups: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    rules: SimilarityRules,
) -> DataFrame:
    load = greatest(
        col("n_bytes") / rules.block_bytes, lit(1 / rules.block_documents)
    ).alias("load")
    members = materialize(
        candidate_groups.join(distinct_sets, "node").select(
            "group", "node", "text_hash", load
        ),
        "families",
    )
    join_keys = ["node", "text_hash"]
    candidate_texts = (
        texts.withColumnRenamed("doc_id", "node")
        .join(members, join_keys, "left_semi")
        .dropDuplicates(join_keys)
    )
    payloads = materialize(candidate_texts.select("node", "text"), "family-texts")
    return link_within_groups(
        members.drop("text_hash"), payloads, partial(_union_similar, rules)
    )


def _union_candidates(
    rules: SimilarityRules, rows: pa.RecordBatch, tiles: np.ndarray, forest: UnionFind
) -> None:
    """Union the pairs in each tile that pass both the size filter and the likelihood-ratio test.

    Rows are sorted by set size, and all tiles are compared at once at an increasing offset in that order.
    """
    threshold = rules.min_percent / 100
    max_log_ratio = -math.log(rules.miss_rate / 10)
    sizes = rows["n_shingles"].to_numpy()
    tile_ids = offsets_to_segment_ids(tiles)
    registers = from_binary_array(rows["registers"], np.uint16)[1].reshape(
        -1, NUM_REGISTERS
    )
    low_bytes = registers.astype(np.uint8)
    min_matches = _min_matching_registers(threshold, max_log_ratio)
    order = np.lexsort((sizes, tile_ids))
    positions = np.arange(len(sizes))
    for offset in count(1):
        positions = positions[positions + offset < tiles[1:][tile_ids[positions]]]
        positions = positions[
            100 * sizes[order[positions]]
            >= rules.min_percent * sizes[order[positions + offset]]
        ]
        if not len(positions):
            return
        unconnected = positions[
            forest.apart(order[positions], order[positions + offset])
        ]
        left = order[unconnected]
        right = order[unconnected + offset]
        matches = low_bytes.take(left, axis=0) == low_bytes.take(right, axis=0)
        has_min_matches = (
            np.bitwise_count(matches.view(np.uint64)).sum(axis=1, dtype=np.uint16)
            >= min_matches
        )
        if has_min_matches.any():
            left = left[has_min_matches]
            right = right[has_min_matches]
            likelihood = JointLikelihood(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            estimate = likelihood.estimate()
            is_candidate = (
                likelihood.log_at(estimate)
                - likelihood.log_at(np.maximum(estimate, threshold))
                <= max_log_ratio
            )
            forest.join(left[is_candidate], right[is_candidate])


def _min_matching_registers(similarity: float, neg_log_prob: float) -> int:
    """Return a register match count that sets of this similarity miss with probability below exp(-neg_log_prob)."""
    probabilities = [
        math.comb(NUM_REGISTERS, n)
        * similarity**n
        * (1 - similarity) ** (NUM_REGISTERS - n)
        for n in range(NUM_REGISTERS)
    ]
    return int(np.searchsorted(np.cumsum(probabilities), math.exp(-neg_log_prob)))


def _union_similar(
    rules: SimilarityRules, rows: pa.RecordBatch, tiles: np.ndarray, forest: UnionFind
) -> None:
    """Union the document pairs in each tile whose exact Jaccard similarity meets the threshold."""
    tile_bytes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), tiles[:-1])
    for chunk in slice_by_size(tile_bytes, CHUNK_BYTES):
        first_row, offsets = tiles[chunk.start], tiles[chunk.start : chunk.stop + 1]
        shingle_sets = build_shingle_sets(
            to_utf8_bytes(rows["text"][first_row : offsets[-1]]), rules.shingle_words
        )
        pairs = [
            first_row + a + _find_similar_pairs(shingle_sets[a:b], rules.min_percent)
            for a, b in pairwise(offsets - first_row)
        ]
        forest.join(*np.concatenate(pairs).T)


def _find_similar_pairs(shingle_sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Return the index pairs of sets with a Jaccard similarity of at least ``min_percent``.

    Intersection sizes come from multiplying the incidence matrix of shared shingles by its transpose.
    """
    sizes = np.array([len(values) for values in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_offsets(shingles[order]))
    row_indices = offsets_to_segment_ids(lengths_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    chunk_width = max(1, _MAX_MATRIX_CELLS // len(shingle_sets))
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[start : start + chunk_width + 1]
        incidence = np.zeros((len(shingle_sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            row_indices[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_segment_ids(chunk_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    intersections *= 100 + min_percent
    return np.argwhere(
        np.triu(
            intersections >= np.add.outer(min_percent * sizes, min_percent * sizes), 1
        )
    )

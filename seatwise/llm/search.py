"""Exact top-k BM25 search over a sharded inverted index, with block-max WAND pruning.

Shards store raw counts and are scored with corpus-wide statistics, so merging their top hits gives the exact
global top k. Each task searches one shard for one block of queries, both read from shared storage.

Pruning follows Ding and Suel (2011). A document is scored only if two upper bounds reach the current k-th best
score: the sum of the posting lists' maxima in its block, and WAND's sum of the overall maxima of the lists
that contain it. Both checks are vectorized over a whole shard instead of using cursors. Short posting lists are
read in full and contribute exact impacts. Long lists, which hold most postings, contribute only upper bounds and
are looked up just for the remaining candidates. The threshold rises within a shard and between waves of shards,
so later shards return very few hits.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, stored as 64-bit
hashes. Query terms are deduplicated, and idf is ``ln(1 + (N - df + 0.5) / (df + 0.5))``.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.feather as feather
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from seatwise.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    stable_argsort,
)
from seatwise.llm.runtime import (
    CHUNK_BYTES,
    Batches,
    create_file,
    select_id_and_text,
    map_batches,
    open_file,
    read_parquet_folder,
    distribute_work,
    materialize,
    materialize_at,
    rebatch_by_text_size,
    make_text_udf,
    require_empty_folder,
    to_utf8_bytes,
)
from seatwise.llm.words import NOT_ALPHANUMERIC, Words
from seatwise.session import create_literal_df
from seatwise.sources.folders import Location, create_scratch_folder

_SHARD_SCHEMA = "file string, n_documents long, n_words long, terms array<struct<term: long, df: long>>"
_HIT_SCHEMA = "query_id long, doc_id long, score double"
_FIRST_WAVE, _WAVE_GROWTH = 4, 4
_QUERY_BATCH_SIZE = 128
# Impacts are float32 multiples of this value, summed in float64. The sums are therefore exact, so identical
# documents tie regardless of shard or order. Upper bounds are summed in float32 and padded for rounding error.
_SCORE_RESOLUTION = 2.0**-32
_PADDING = 1.001


@dataclass(frozen=True)
class Ranking:
    """BM25 parameters ``k1`` and ``b`` and the number of hits ``k``. The other fields only affect performance.

    A posting list is long if it contains more than the fraction ``long_list`` of a shard's documents.
    """

    k: int = 10
    k1: float = 1.2
    b: float = 0.75
    block_documents: int = 4
    long_list: float = 0.1
    query_block_bytes: int = 48 * 2**20


def build_index(
    documents_df: DataFrame, index_dir: str, shard_bytes: int = 48 * 2**20
) -> None:
    """Write one inverted index shard per ``shard_bytes`` of text, a shard manifest and global document frequencies.

    Rows with a null id are dropped. Every other row, including duplicates, is indexed in full as one
    document. A text that is null or has no words counts towards the corpus size but never matches.
    """
    folder = require_empty_folder(documents_df.sparkSession, index_dir)
    texts_df = select_id_and_text(documents_df).where(col("doc_id").isNotNull())
    shards_df = map_batches(
        texts_df, partial(_write_shards, folder.path, shard_bytes), _SHARD_SCHEMA
    )
    terms_df = materialize_at(shards_df, folder / "shards.parquet").select(
        inline("terms")
    )
    materialize_at(
        terms_df.groupBy("term").agg(F.sum("df").alias("df")), folder / "terms.parquet"
    )


def search(
    queries_df: DataFrame, index_dir: str, ranking: Ranking = Ranking()
) -> DataFrame:
    """Return ``query_id, rank, doc_id, score`` for the top ``k`` documents sharing a term with each query's ``text``.

    Ties are broken by ascending ``doc_id``. Queries are deduplicated by ``query_id``, keeping the maximum
    ``text``. A query with a null id or no words returns no hits, as does any query against an empty index.
    """
    spark = queries_df.sparkSession
    index_folder = Location(spark, Location(spark, index_dir).qualified())
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(
        (index_folder / "shards.parquet").path
    )
    n_shards, n_documents, n_words = shards_df.agg(
        count("*"), F.sum("n_documents"), F.sum("n_words")
    ).first()
    query_folder = _write_query_blocks(spark, queries_df, index_folder, ranking)
    blocks = [
        name
        for name in (query_folder / "terms").children()
        if name.startswith("block=")
    ]

    numbered_df = shards_df.select(
        "file",
        row_number().over(Window.orderBy(xxhash64("file"), "file")).alias("number"),
    )
    hits_df = create_literal_df(spark, [], _HIT_SCHEMA)
    n_searched = 0
    while blocks and n_searched < n_shards:
        wave_df = numbered_df.where(
            col("number").between(
                n_searched + 1,
                n_searched := max(_FIRST_WAVE, n_searched * _WAVE_GROWTH),
            )
        )
        threshold_folder = _write_score_thresholds(
            hits_df, query_folder, n_searched, ranking.k
        )
        work_df = distribute_work(
            wave_df.select("file", explode(lit(blocks)).alias("block"))
        )
        task = _SearchTask(
            index_folder.path,
            query_folder.path,
            threshold_folder.path,
            n_documents,
            n_words / n_documents,
            ranking,
        )
        ranked_df = hits_df.union(
            map_batches(work_df, task.run, _HIT_SCHEMA)
        ).withColumn("rank", _rank())
        hits_df = materialize(
            ranked_df.where(col("rank") <= ranking.k).drop("rank"), "hits"
        )
    return hits_df.select("query_id", _rank().alias("rank"), "doc_id", "score")


class Shard:
    """A shard's posting lists and BM25 impacts for the query terms. ``scored`` counts the documents not pruned.

    Documents are assigned slots in a grid with one column per block, so block bounds apply by NumPy broadcasting.
    """

    def __init__(
        self,
        postings: dict[str, np.ndarray],
        idf: pd.Series,
        mean_length: float,
        ranking: Ranking,
    ) -> None:
        weights = idf.reindex(postings["terms"]).to_numpy()
        term_indices = np.flatnonzero(~np.isnan(weights))
        sizes = postings["sizes"][term_indices]
        selected = np.repeat(~np.isnan(weights), postings["sizes"])
        offsets = lengths_to_offsets(sizes)
        rows = postings["rows"][selected]
        term_freqs = postings["counts"][selected]
        length_norms = ranking.k1 * (
            1 - ranking.b + ranking.b * postings["lengths"] / mean_length
        )
        impacts = term_freqs / (term_freqs + length_norms[rows])
        impacts *= np.repeat(
            weights[term_indices] * (ranking.k1 + 1) / _SCORE_RESOLUTION, sizes
        )
        impacts = np.ceil(impacts, out=impacts).astype(np.float32) * _SCORE_RESOLUTION

        block, index_in_block = np.divmod(
            np.arange(len(length_norms)), ranking.block_documents
        )
        self._grid = (ranking.block_documents, block[-1] + 1)
        doc_slots = index_in_block * self._grid[1] + block
        self._k, self._doc_ids, self.scored = (
            ranking.k,
            np.zeros(math.prod(self._grid), np.int64),
            0,
        )
        self._doc_ids[doc_slots] = postings["doc_ids"]
        posting_slots = doc_slots.astype(np.min_scalar_type(len(self._doc_ids)))[rows]
        self._terms = pd.Index(postings["terms"][term_indices])
        self._place_type = posting_slots.dtype
        # Joining bytes objects is several times faster than gathering the same ranges from an array.
        self._places, self._impacts = (
            to_binary_array(offsets, values).to_numpy(False)
            for values in (posting_slots, impacts)
        )

        long_lists = np.flatnonzero(sizes > ranking.long_list * len(doc_slots))
        long_lists = long_lists[np.argsort(sizes[long_lists])]
        self._column = np.full(len(term_indices), -1)
        self._column[long_lists] = np.arange(len(long_lists))
        selected = concat_ranges(offsets[long_lists], sizes[long_lists])
        self._long_impacts = np.zeros((len(self._doc_ids), len(long_lists)), np.float32)
        self._long_impacts[
            posting_slots[selected],
            offsets_to_segment_ids(lengths_to_offsets(sizes[long_lists])),
        ] = impacts[selected]
        self._block_maxima = (
            self._long_impacts.reshape(*self._grid, len(long_lists)).max(axis=0).T
            * _PADDING
        )
        # Bitmap of the long lists containing each document. The eight lists in a byte have similar sizes and share a maximum.
        self._holders = np.packbits(self._long_impacts > 0, axis=1)
        self._list_maxima = np.maximum.reduceat(
            self._block_maxima.max(axis=1), np.arange(0, len(long_lists), 8)
        )

    def search(
        self, terms: pa.ListArray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the ids and scores of the top documents that reach its score threshold."""
        list_indices = self._terms.get_indexer(terms.flatten().to_numpy())
        query_indices = offsets_to_segment_ids(terms.offsets.to_numpy())[
            list_indices >= 0
        ]
        list_indices = list_indices[list_indices >= 0]
        columns = self._column[list_indices]
        long_masks = np.zeros((len(terms), len(self._block_maxima)), np.float32)
        long_masks[query_indices[columns >= 0], columns[columns >= 0]] = 1
        short_lists = list_indices[columns < 0]
        offsets = np.searchsorted(query_indices[columns < 0], np.arange(len(terms) + 1))
        by_query = zip(
            pairwise(offsets.tolist()),
            long_masks.astype(float),
            long_masks @ self._block_maxima,
            thresholds,
            strict=True,
        )
        for (start, stop), long_mask, block_bounds, threshold in by_query:
            yield self._best(
                short_lists[start:stop],
                long_mask,
                block_bounds.astype(float),
                max(threshold, _SCORE_RESOLUTION),
            )

    def _best(
        self,
        short_lists: np.ndarray,
        long_mask: np.ndarray,
        block_bounds: np.ndarray,
        threshold: float,
    ) -> tuple:
        slots = np.frombuffer(b"".join(self._places[short_lists]), self._place_type)
        k = self._k
        partial_scores = np.bincount(
            slots,
            np.frombuffer(b"".join(self._impacts[short_lists]), np.float32),
            len(self._doc_ids),
        )
        candidates = np.flatnonzero(
            partial_scores.reshape(self._grid) >= threshold - block_bounds
        )
        if len(candidates) > 8 * k:
            match_counts = np.bitwise_count(
                self._holders.take(candidates, axis=0) & np.packbits(long_mask > 0)
            )
            upper_bounds = partial_scores[candidates] + np.minimum(
                match_counts @ self._list_maxima,
                block_bounds[candidates % self._grid[1]],
            )
            if np.count_nonzero(upper_bounds >= threshold) > 12 * k:
                top_candidates = candidates[upper_bounds.argpartition(-3 * k)[-3 * k :]]
                threshold = max(
                    threshold,
                    np.sort(self._score(top_candidates, partial_scores, long_mask))[-k],
                )
            candidates = candidates[upper_bounds >= threshold]
        scores = self._score(candidates, partial_scores, long_mask)
        doc_ids = self._doc_ids[candidates[scores >= threshold]]
        scores = scores[scores >= threshold]
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return doc_ids[top_k], scores[top_k]

    def _score(
        self, slots: np.ndarray, partial_scores: np.ndarray, long_mask: np.ndarray
    ) -> np.ndarray:
        self.scored += len(slots)
        return partial_scores[slots] + self._long_impacts.take(slots, axis=0).dot(
            long_mask
        )


def build_posting_lists(chunks: Batches) -> dict[str, np.ndarray]:
    """Build posting lists, numbering documents by length so that impacts within a block are similar."""
    doc_ids = []
    lengths = []
    rows = []
    terms = []
    counts = []
    for chunk in chunks:
        words = Words.of(to_utf8_bytes(chunk["text"]), NOT_ALPHANUMERIC)
        chunk_rows, chunk_terms, chunk_counts = _count_terms(words)
        rows.append((chunk_rows + sum(map(len, lengths))).astype(np.uint32))
        terms.append(chunk_terms)
        counts.append(
            chunk_counts.astype(np.min_scalar_type(chunk_counts.max(initial=0)))
        )
        doc_ids.append(chunk["doc_id"].to_numpy().copy())
        lengths.append(words.counts)
    terms = pa.chunked_array(terms).dictionary_encode().combine_chunks()
    lengths = np.concatenate(lengths)
    length_order = np.argsort(lengths, kind="stable")
    term_order = stable_argsort(terms.indices.to_numpy())
    row_mapping = np.argsort(length_order).astype(np.min_scalar_type(len(lengths)))
    return {
        "doc_ids": np.concatenate(doc_ids)[length_order],
        "lengths": lengths[length_order],
        "terms": terms.dictionary.to_numpy(),
        "sizes": np.bincount(terms.indices),
        "rows": np.concatenate([row_mapping[chunk_rows] for chunk_rows in rows])[
            term_order
        ],
        "counts": np.concatenate(counts)[term_order],
    }


@dataclass(frozen=True)
class _SearchTask:
    index_dir: str
    query_dir: str
    floor_dir: str
    n_documents: int
    mean_length: float
    ranking: Ranking

    def run(self, batches: Batches) -> Iterator[list]:
        for work_item in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = self._shard(work_item["file"], work_item["block"])
            thresholds = _read_series(
                posixpath.join(self.floor_dir, work_item["block"]), "query_id", "floor"
            )
            queries = read_parquet_folder(
                posixpath.join(self.query_dir, "queries", work_item["block"])
            )
            for query_batch in filter(len, queries.to_batches(_QUERY_BATCH_SIZE)):
                query_ids = query_batch["query_id"].to_numpy()
                doc_ids, scores = zip(
                    *shard.search(
                        query_batch["terms"], thresholds.loc[query_ids].to_numpy()
                    ),
                    strict=True,
                )
                yield [
                    np.repeat(query_ids, list(map(len, scores))),
                    np.concatenate(doc_ids),
                    np.concatenate(scores),
                ]

    def _shard(self, file_name: str, block: str) -> Shard:
        with open_file(posixpath.join(self.index_dir, file_name)) as stream:
            table = feather.read_table(stream, use_threads=False)
        doc_freqs = _read_series(
            posixpath.join(self.query_dir, "terms", block), "term", "df"
        )
        postings = {
            name: table[name][0].values.to_numpy() for name in table.column_names
        }
        return Shard(
            postings,
            np.log1p((self.n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)),
            self.mean_length,
            self.ranking,
        )


def _write_shards(index_dir: str, shard_bytes: int, batches: Batches) -> Iterator[list]:
    """Write a partition's shards. Texts are indexed chunk by chunk, so a task never holds a whole shard's text."""
    attempt_id = TaskContext.get().taskAttemptId()
    chunk_bytes = min(CHUNK_BYTES, shard_bytes)
    chunks = rebatch_by_text_size(batches, chunk_bytes)
    for shard_number, first_chunk in enumerate(chunks):
        postings = build_posting_lists(
            chain([first_chunk], islice(chunks, shard_bytes // chunk_bytes - 1))
        )
        file_name = f"shard-{attempt_id:06d}-{shard_number:04d}.arrow"
        table = pa.table(
            {
                field: to_list_array([0, len(values)], values)
                for field, values in postings.items()
            }
        )
        with create_file(posixpath.join(index_dir, file_name)) as stream:
            feather.write_feather(table, stream, compression="zstd")
        terms = to_list_array(
            [0, len(postings["terms"])],
            to_struct_array(term=postings["terms"], df=postings["sizes"]),
        )
        yield [
            [file_name],
            [len(postings["doc_ids"])],
            [postings["lengths"].sum()],
            terms,
        ]


def _write_query_blocks(
    spark: SparkSession, queries_df: DataFrame, index_folder: Location, ranking: Ranking
) -> Location:
    """Write the tokenized queries and their terms' document frequencies, partitioned into blocks sized by text bytes."""
    query_folder = Location(spark, create_scratch_folder(spark, "queries").qualified())
    valid_df = queries_df.select(
        col("query_id").cast("long"), col("text").cast("string")
    ).dropna()
    n_blocks = (
        valid_df.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        // ranking.query_block_bytes
        + 1
    )
    terms = make_text_udf(_extract_distinct_terms, "array<long>")("text").alias("terms")
    deduplicated_df = valid_df.groupBy("query_id").agg(F.max("text").alias("text"))
    tokenized_df = deduplicated_df.select(
        "query_id", terms, pmod(xxhash64("query_id"), n_blocks).alias("block")
    )
    tokenized_df.write.parquet(
        (query_folder / "queries").path, partitionBy="block", compression="zstd"
    )

    staged_df = spark.read.schema(tokenized_df.schema).parquet(
        (query_folder / "queries").path
    )
    doc_freqs_df = spark.read.schema("term long, df long").parquet(
        (index_folder / "terms.parquet").path
    )
    matched_terms_df = (
        staged_df.select("block", explode("terms").alias("term"))
        .distinct()
        .join(doc_freqs_df, "term")
    )
    matched_terms_df.write.parquet((query_folder / "terms").path, partitionBy="block")
    return query_folder


def _write_score_thresholds(
    hits_df: DataFrame, query_folder: Location, wave_id: int, k: int
) -> Location:
    """Write each query's current k-th best score, or 0 if it has fewer than ``k`` hits."""
    target = query_folder / f"floors-{wave_id}"
    thresholds_df = hits_df.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("floor")
    )
    queries_df = hits_df.sparkSession.read.parquet(
        (query_folder / "queries").path
    ).select("query_id", "block")
    partitioned_df = (
        queries_df.join(thresholds_df, "query_id", "left")
        .fillna(0.0)
        .repartition("block")
    )
    partitioned_df.write.parquet(target.path, partitionBy="block")
    return target


def _rank() -> Column:
    return row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )


def _read_series(path: str, key_column: str, value_column: str) -> pd.Series:
    table = read_parquet_folder(path)
    return pd.Series(table[value_column].to_numpy(), table[key_column].to_numpy())


def _count_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term and frequency of each distinct (text, term) pair, ordered by text index."""
    terms = words.hashes().view(np.int64)
    text_indices = offsets_to_segment_ids(words.bounds)
    for start, stop in pairwise(words.bounds.tolist()):
        terms[start:stop].sort()
    run_offsets = find_run_offsets(terms, text_indices)
    return text_indices[run_offsets[:-1]], terms[run_offsets[:-1]], np.diff(run_offsets)


def _extract_distinct_terms(texts: list[bytes]) -> pa.Array:
    text_indices, terms, _ = _count_terms(Words.of(texts, NOT_ALPHANUMERIC))
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), terms
    )

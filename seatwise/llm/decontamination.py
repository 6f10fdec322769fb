"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. A binary search for
every suffix of every benchmark item finds that suffix's longest exact match, and the adjacent entries give all
occurrences of a full window. The benchmark is written to shared storage in blocks based on its measured size,
which each task searches sequentially. Regardless of benchmark size, the corpus is therefore read and sorted
once and never shuffled, even when dropping contaminated documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from seatwise.llm.arrays import (
    to_list_array,
    to_struct_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from seatwise.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    read_parquet_folder,
    rebatch_by_text_size,
    make_text_udf,
    to_utf8_bytes,
)
from seatwise.llm.suffix_sort import sort_by_doubling
from seatwise.llm.words import NOT_ALPHANUMERIC, Words
from seatwise.llm.worker_memory import step_cache
from seatwise.sources.folders import create_scratch_folder

_MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
# Longer matches are built by merging windows. Extending a match from each of its words would take quadratic time.
_SEARCH_DEPTH = 64


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds and size limits for contamination detection.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter but non-empty.
    A document is contaminated if matching windows cover at least one in every ``words_per_hit`` of its words.
    """

    window: int = 13
    words_per_hit: int = 20
    shard_bytes: int = 4 * 2**20
    block_bytes: int = 8 * 2**20

    def condemn(self, n_hit: Column, n_words: Column) -> Column:
        return (n_hit > 0) & (self.words_per_hit * n_hit >= n_words)


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document: ``doc_id, text_hash, n_words, matches, n_hit, item_ids, contaminated``.

    ``matches`` lists the maximal exact matches that contain a window, with offsets in words. A window repeated
    within an item is reported at its first occurrence. Rows are deduplicated by id and text, with null treated as
    a regular id. Null text has no words, and long texts are searched in full. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. An empty benchmark produces no matches, and an empty corpus
    produces no rows. Other columns are ignored.
    """
    search_result = _build_matches_column(benchmark_df, rules).alias("found")
    matches_df = select_id_and_text(documents_df).select(
        "doc_id", xxhash64("text").alias("text_hash"), search_result
    )
    deduplicated_df = matches_df.select(
        "doc_id", "text_hash", "found.*"
    ).dropDuplicates(["doc_id", "text_hash"])
    item_ids = array_sort(array_distinct(array_compact(col("matches.item_id"))))
    match_columns = {
        "matches": array_sort("matches"),
        "n_hit": _count_covered_words(col("matches")),
        "item_ids": item_ids,
    }
    return deduplicated_df.withColumns(match_columns).withColumn(
        "contaminated", rules.condemn(col("n_hit"), col("n_words"))
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the uncontaminated rows, including duplicates, with all columns unchanged."""
    search_result = _build_matches_column(benchmark_df, rules)
    return documents_df.filter(
        ~rules.condemn(
            _count_covered_words(search_result["matches"]), search_result["n_words"]
        )
    )


def find_longest_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one occurrence of each benchmark item's longest match in the corpus, with no minimum length.

    Columns: ``item_id, length, item_start, doc_id, start``. Items that share no words with the corpus are omitted.
    """
    match_fields = ["length", "item_start", "doc_id", "start"]
    schema = "item_id string, " + ", ".join(f"{name} long" for name in match_fields)
    search = partial(
        _find_longest_by_item, _write_blocks(benchmark_df, rules.block_bytes), rules
    )
    shard_matches_df = map_batches(select_id_and_text(documents_df), search, schema)
    return (
        shard_matches_df.groupBy("item_id")
        .agg(F.max(struct(*match_fields)).alias("best"))
        .select("item_id", "best.*")
    )


class _BenchmarkBlock:
    """A tokenized block of benchmark items. Each word starts a suffix that extends to the end of its item."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        words = Words.of(to_utf8_bytes(rows["text"]), NOT_ALPHANUMERIC)
        self.ids = rows["item_id"].combine_chunks()
        self.words = words.strings().dictionary_encode()
        self.item = offsets_to_segment_ids(words.bounds)
        self.offset = np.arange(len(self.item)) - words.bounds[self.item]
        self.remaining = words.counts[self.item] - self.offset
        self.window = np.minimum(words.counts, window)[self.item]


class _SuffixArrayShard:
    """A word-level suffix array over a shard. Each text ends with a unique sentinel, so matches cannot span texts."""

    def __init__(self, texts: list[bytes]) -> None:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        sentinels = len(encoded.dictionary) + np.arange(len(texts))
        self.dictionary = encoded.dictionary
        self.word_counts = words.counts
        self.bounds = words.bounds + np.arange(len(texts) + 1)
        self.symbols = np.insert(
            encoded.indices.to_numpy().astype(np.int64), words.bounds[1:], sentinels
        )
        self.suffixes = sort_by_doubling(self.symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to text indices and word offsets within those texts."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return text_idx, positions - self.bounds[text_idx]


class _BlockSearch:
    """Searches a shard for the suffixes of a benchmark block, re-encoded with the shard's dictionary."""

    def __init__(self, shard: _SuffixArrayShard, items: _BenchmarkBlock) -> None:
        self.items = items
        self.symbols = shard.symbols
        self.suffixes = shard.suffixes
        shard_codes = (
            pc.index_in(items.words.dictionary, shard.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        self.patterns = shard_codes[items.words.indices.to_numpy()]

    def longest(self, max_depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of each item suffix's longest match, found next to its insertion point."""
        starts = np.arange(len(self.patterns))
        lengths = self.items.remaining.clip(0, max_depth)
        insertion_idx = self.bisect(starts, lengths)
        left_pos = self.suffixes[np.maximum(insertion_idx - 1, 0)]
        right_pos = self.suffixes[insertion_idx]
        (left_lcp, _), (right_lcp, _) = self._compare(
            left_pos, starts, lengths
        ), self._compare(right_pos, starts, lengths)
        return np.maximum(left_lcp, right_lcp), np.where(
            left_lcp > right_lcp, left_pos, right_pos
        )

    def bisect(
        self, starts: np.ndarray, lengths: np.ndarray, after: bool = False
    ) -> np.ndarray:
        """Return the lower bound of the suffixes starting with each pattern, or the upper bound if ``after`` is set."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes) - 1)
        while (low < high).any():
            middle = (low + high) // 2
            _, sign = self._compare(self.suffixes[middle], starts, lengths)
            go_right = sign <= 0 if after else sign < 0
            low = np.where(go_right, middle + 1, low)
            high = np.where(go_right, high, middle)
        return low

    def _compare(
        self, positions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix-pattern pair's longest common prefix (LCP) length and difference at the first mismatch."""
        lcp = lengths.copy()
        sign = np.zeros(len(starts), np.int64)
        active, depth = np.arange(len(starts)), 0
        while len(active):
            sign[active] = difference = (
                self.symbols[positions[active] + depth]
                - self.patterns[starts[active] + depth]
            )
            lcp[active[difference != 0]] = depth
            depth += 1
            active = active[(difference == 0) & (lengths[active] > depth)]
        return lcp, sign


def _build_matches_column(benchmark_df: DataFrame, rules: ContaminationRules) -> Column:
    """Build a struct of ``n_words`` and ``matches`` for the ``text`` column, with matches sorted by start offset."""
    search = partial(
        _find_matches_by_text,
        _write_blocks(benchmark_df, rules.block_bytes),
        rules.window,
    )
    return make_text_udf(
        search, f"n_words long, matches {_MATCHES_SCHEMA}", rules.shard_bytes
    )(col("text").cast("string"))


def _find_matches_by_text(
    blocks: list[str], window: int, texts: list[bytes]
) -> pa.Array:
    shard = _SuffixArrayShard(texts)
    block_results = [
        _find_window_matches(shard, _read_block(address, window)) for address in blocks
    ]
    positions = np.concatenate(
        [np.empty(0, np.int64), *(positions for positions, _ in block_results)]
    )
    matches = pa.chunked_array(
        [matches.cast(_MATCH_ARROW_TYPE) for _, matches in block_results],
        _MATCH_ARROW_TYPE,
    ).combine_chunks()
    order = np.argsort(positions, kind="stable")
    matches_by_text = to_list_array(
        np.searchsorted(positions[order], shard.bounds), matches.take(order)
    )
    return to_struct_array(n_words=shard.word_counts, matches=matches_by_text)


def _find_window_matches(
    shard: _SuffixArrayShard, items: _BenchmarkBlock
) -> tuple[np.ndarray, pa.Array]:
    """Find maximal matches and return their start positions in the shard along with the match structs."""
    search = _BlockSearch(shard, items)
    matched = np.flatnonzero(
        search.longest(items.window.max(initial=_SEARCH_DEPTH))[0] >= items.window
    )
    lower_bounds = search.bisect(matched, items.window[matched])
    unique_idx = np.unique(items.item[matched] << 32 | lower_bounds, return_index=True)[
        1
    ]
    matched = matched[unique_idx]
    lower_bounds = lower_bounds[unique_idx]
    counts = search.bisect(matched, items.window[matched], after=True) - lower_bounds
    suffix = np.repeat(matched, counts)
    position = shard.suffixes[concat_ranges(lower_bounds, counts)]

    # Merge windows that are consecutive in both the item and the corpus into a single match.
    order = np.lexsort((suffix, position - suffix))
    suffix, position = suffix[order], position[order]
    run_offsets = find_run_offsets(
        position - suffix, suffix - np.arange(len(suffix)), items.item[suffix]
    )
    suffix = suffix[run_offsets[:-1]]
    position = position[run_offsets[:-1]]
    return position, to_struct_array(
        start=shard.locate(position)[1],
        length=items.window[suffix] + np.diff(run_offsets) - 1,
        item_id=items.ids.take(items.item[suffix]),
        item_start=items.offset[suffix],
    )


def _find_longest_by_item(
    blocks: list[str], rules: ContaminationRules, batches: Batches
) -> Iterator[list]:
    for batch in rebatch_by_text_size(batches, rules.shard_bytes):
        shard = _SuffixArrayShard(to_utf8_bytes(batch["text"]))
        for address in blocks:
            items = _read_block(address, rules.window)
            lengths, positions = _BlockSearch(shard, items).longest()
            longest_idx = np.lexsort((lengths, items.item))[
                find_run_offsets(items.item)[1:] - 1
            ]
            longest_idx = longest_idx[lengths[longest_idx] > 0]
            text_idx, start = shard.locate(positions[longest_idx])
            yield [
                items.ids.take(items.item[longest_idx]),
                lengths[longest_idx],
                items.offset[longest_idx],
                batch["doc_id"].take(text_idx),
                start,
            ]


def _write_blocks(benchmark_df: DataFrame, block_bytes: int) -> list[str]:
    """Write the distinct items as hash-partitioned blocks of about ``block_bytes``, and return the block paths."""
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    total_bytes = items_df.agg(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text"))))
    ).first()[0]
    bucketed_df = items_df.withColumn(
        "block", pmod(xxhash64("item_id", "text"), total_bytes // block_bytes + 1)
    )
    folder = create_scratch_folder(benchmark_df.sparkSession, "benchmark")
    bucketed_df.repartition("block").write.parquet(
        folder.path, partitionBy="block", compression="zstd"
    )
    return [
        (folder / name).qualified()
        for name in sorted(folder.children())
        if name.startswith("block=")
    ]


@step_cache
def _read_block(address: str, window: int) -> _BenchmarkBlock:
    """Load a benchmark block. Cached so that each Python worker reads a single-block benchmark only once."""
    return _BenchmarkBlock(read_parquet_folder(address), window)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        covered_words = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(covered_words.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]

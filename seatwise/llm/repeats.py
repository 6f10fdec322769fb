"""Exact substring deduplication across documents, using suffix arrays.

A window is ``window`` consecutive bytes of a document. It is a duplicate if the same bytes occur anywhere in a
document with a smaller id. Identical windows are adjacent in a suffix array, and the array is partitioned by
content so that no task needs the whole corpus:

1. Each window's anchor is its minimizer: the substring of about half its length with the smallest hash.
   Identical windows therefore have the same anchor, and adjacent windows usually share one.
2. Anchors are counted across the corpus. Only windows whose anchor occurs in at least two documents remain
   candidates. They are grouped by ``home``, the corpus region in which that anchor first occurs.
3. Consecutive windows with the same home are extracted as one excerpt, so copies of a passage are co-located
   nearly intact. A suffix array is built for each home by Lyndon grouping. In each run of suffixes that start
   with the same window, those outside the earliest document are duplicates.
4. The duplicate locations are shuffled back to their documents.

A home larger than ``max_array_bytes`` would stall all the suffix arrays built in the same batch. Its excerpts
are instead deduplicated and then compared window by window, which is equally exact. For hot anchors, this starts
before the shuffle and is keyed by content to avoid skew. Hashes are used only for partitioning; matches are
always confirmed on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, zeroifnull

from seatwise.errors import JobError
from seatwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    sliding_uint64_view,
    from_binary_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    mix64,
    slice_by_size,
)
from seatwise.llm.packets import PACKET_SCHEMA, Topic
from seatwise.llm.runtime import (
    Batches,
    select_id_and_text,
    map_batches,
    rebatch_by_text_size,
    to_utf8_bytes,
)
from seatwise.llm.suffix_sort import sort_by_grouping

# Location of a run of windows within its document, and the group in which it is compared.
_LOCATION_DTYPE = np.dtype(
    [("start", "<u4"), ("windows", "<u2"), ("home", "<u8"), ("hot", "?")]
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_PIECE_BYTES = 2**16
_ARRAY_BYTES = 2**18
_EXCERPT_BATCH_SIZE = 2**16
_LOW_32_BIT_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class RepeatRules:
    """Substring deduplication settings. Only ``window`` affects the result; the rest tune performance.

    There is one bucket per ``bucket_bytes`` of text. An anchor is hot if it occurs more than ``hot_in_chunk``
    times in a chunk of that size, or more than ``hot_in_corpus`` times overall. A home region spans ``home_bytes``.
    """

    window: int = 50
    bucket_bytes: int = 8 * 2**20
    home_bytes: int = 192
    max_array_bytes: int = 4096
    hot_in_chunk: int = 256
    hot_in_corpus: int = 4096
    fan_out: int = 2048

    def __post_init__(self) -> None:
        if not 8 <= self.window <= 1000:
            raise JobError(f"A window has 8 to 1000 bytes, not {self.window}")


def remove_repeats(
    documents: DataFrame, rules: RepeatRules = RepeatRules()
) -> DataFrame:
    """Remove passages that already occur in a document with a smaller id.

    Returns one row per document: ``doc_id, n_bytes``, the maximal removed byte ``spans``, and the ``kept`` bytes.
    ``kept`` is binary because a span may end inside a character. Null texts are treated as empty, and long texts
    are not truncated. Rows are deduplicated by id, keeping the greatest text. Rows with a null id cannot be
    ordered, so they are left intact and do not affect other documents. Empty input returns no rows, and other
    columns are ignored.
    """
    rows = select_id_and_text(documents).select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    texts = (
        rows.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    total_bytes = rows.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    stages = _DedupStages(rules, max(total_bytes // rules.bucket_bytes, num_partitions))

    # Sort the input so that a retried task produces the same chunks, and thus the same packets, as the failed attempt.
    packets = map_batches(
        texts.sortWithinPartitions("doc_id"), stages.find_anchors, PACKET_SCHEMA
    )
    packets = stages.anchors.by_bucket(packets, stages.count_anchors)
    candidates = stages.places.by_bucket(
        packets, stages.places_by_document, "doc_id long, places binary"
    )
    packets = map_batches(
        texts.join(candidates, "doc_id").sortWithinPartitions("doc_id"),
        stages.cut_excerpts,
        PACKET_SCHEMA,
    )
    packets = stages.excerpts.by_bucket(packets, stages.compare_excerpts)
    packets = stages.windows.by_bucket(packets, stages.compare_windows)
    spans = stages.places.by_bucket(
        packets, stages.spans_by_document, f"doc_id long, spans {_SPANS_SCHEMA}"
    )

    # All three uses of ``texts`` reuse one shuffle as long as their plans match. A use directly under a union breaks this.
    empty_spans = array().cast(_SPANS_SCHEMA)
    schema = f"doc_id long, n_bytes long, spans {_SPANS_SCHEMA}, kept binary"
    texts_with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", empty_spans)
    )
    null_id_rows = rows.filter(col("doc_id").isNull()).withColumn("spans", empty_spans)
    return map_batches(texts_with_spans, _remove_spans, schema).union(
        map_batches(null_id_rows, _remove_spans, schema)
    )


class _DedupStages:
    """The executor-side stages that run between shuffles, in pipeline order."""

    def __init__(self, rules: RepeatRules, buckets: int) -> None:
        self.rules, self.buckets = rules, buckets
        self.anchor_bytes = max(8, rules.window // 16 * 8)
        self.anchors_per_window = rules.window - self.anchor_bytes + 1
        self.excerpt_bytes = (
            rules.home_bytes + 2 * self.anchors_per_window + rules.window
        )
        self.anchors, self.places = self._topic("anchors", 0), self._topic("places", 0)
        self.excerpts, self.windows = self._topic(
            "excerpts", self.excerpt_bytes
        ), self._topic("windows", rules.window)

    def find_anchors(self, batches: Batches) -> Iterator[list]:
        """Emit anchor records. Locally hot anchors skip counting, except for one record that marks them hot globally."""
        for rows in rebatch_by_text_size(batches, self.rules.bucket_bytes):
            pieces = [
                (
                    doc_id,
                    start,
                    text[start : start + _PIECE_BYTES + self.rules.window - 1],
                )
                for doc_id, text in zip(
                    rows["doc_id"].to_pylist(), to_utf8_bytes(rows["text"]), strict=True
                )
                for start in range(0, len(text) - self.rules.window + 1, _PIECE_BYTES)
            ]
            slices = slice_by_size([len(piece) for _, _, piece in pieces], _PIECE_BYTES)
            records = np.concatenate(
                [
                    np.empty(0, self.anchors.dtype),
                    *(self._anchored(pieces[s]) for s in slices),
                ]
            )
            keys = records["bucket"].astype(np.int64) << 32 | records["mark"]
            order = np.argsort(keys)
            run_offsets = find_run_offsets(keys[order])
            records["hot"][order] = np.repeat(
                np.diff(run_offsets) > self.rules.hot_in_chunk, np.diff(run_offsets)
            )
            skip_counting = records["hot"].copy()
            skip_counting[order[run_offsets[:-1]]] = False
            yield self.anchors.packets(records.compress(~skip_counting))
            yield self._to_documents(records.compress(skip_counting))

    def count_anchors(self, records: np.ndarray) -> Iterator[list]:
        order = np.argsort(records["mark"])
        run_offsets = find_run_offsets(records["mark"][order])
        doc_ids = records["doc_id"][order]
        run_starts = run_offsets[:-1]
        counts = np.diff(run_offsets)
        min_doc_ids = np.minimum.reduceat(doc_ids, run_offsets[:-1])
        is_hot = np.logical_or.reduceat(records["hot"][order], run_starts) | (
            counts > self.rules.hot_in_corpus
        )
        is_candidate = is_hot | (min_doc_ids < np.maximum.reduceat(doc_ids, run_starts))
        order = order[np.repeat(is_candidate, counts)]
        counts = counts[is_candidate]
        min_doc_ids = min_doc_ids[is_candidate]

        starts = np.where(
            records["doc_id"][order] == np.repeat(min_doc_ids, counts),
            records["start"][order],
            2**32 - 1,
        )
        region_ids = (
            np.minimum.reduceat(starts, lengths_to_offsets(counts)[:-1])
            // self.rules.home_bytes
        )
        records["home"][order] = np.repeat(
            mix64(min_doc_ids.view(np.uint64)) + region_ids, counts
        )
        records["hot"][order] = np.repeat(is_hot[is_candidate], counts)
        yield self._to_documents(records.take(np.sort(order)))

    def places_by_document(self, records: np.ndarray) -> Iterator[list]:
        """Merge adjacent runs with the same home into excerpts. Hot runs stay unmerged so they align across copies."""
        records = records.take(np.lexsort((records["start"], records["doc_id"])))
        window_offsets = lengths_to_offsets(records["windows"])
        hot_run_ids = np.where(records["hot"], window_offsets[1:], 0)
        run_offsets = find_run_offsets(
            records["doc_id"],
            records["home"],
            records["start"] - window_offsets[:-1],
            hot_run_ids,
        )
        run_ids = offsets_to_segment_ids(run_offsets)
        run_offsets = find_run_offsets(
            run_ids,
            (window_offsets[:-1] - window_offsets[run_offsets[run_ids]])
            // self.rules.home_bytes,
        )
        excerpts = records.take(run_offsets[:-1])
        excerpts["windows"] = np.diff(window_offsets[run_offsets])
        doc_offsets = find_run_offsets(excerpts["doc_id"])
        yield [
            excerpts["doc_id"][doc_offsets[:-1]],
            to_binary_array(doc_offsets, _cast_records(excerpts, _LOCATION_DTYPE)),
        ]

    def cut_excerpts(self, batches: Batches) -> Iterator[list]:
        """Extract excerpts for comparison, deduplicating the hot ones before the shuffle.

        Only the first copy of a hot excerpt is compared. Copies in later documents are known duplicates. A copy
        in the same document inherits the result of the first, which starts ``echo`` bytes earlier.
        """
        for rows in rebatch_by_text_size(batches, self.rules.bucket_bytes):
            text_offsets, data = from_binary_array(rows["text"], np.uint8)
            location_offsets, locations = from_binary_array(
                rows["places"], _LOCATION_DTYPE
            )
            row_indices = offsets_to_segment_ids(location_offsets)
            doc_ids = rows["doc_id"].to_numpy()[row_indices]
            starts = text_offsets[row_indices] + locations["start"]
            excerpt_view = sliding_window_view(
                np.pad(data, (0, self.excerpt_bytes)), self.excerpt_bytes
            )
            for chunk in slice_by_size(
                np.ones(len(locations), np.int64), _EXCERPT_BATCH_SIZE
            ):
                records = _cast_records(locations[chunk], self.excerpts.dtype)
                records["doc_id"], records["content"] = doc_ids[chunk], excerpt_view[
                    starts[chunk]
                ] * self._filled(records)
                hot_records = records.compress(records["hot"])
                _, first_indices, content_ids = np.unique(
                    _assign_content_ids(hot_records),
                    return_index=True,
                    return_inverse=True,
                )
                originals = _cast_records(hot_records, self.places.dtype).take(
                    first_indices[content_ids]
                )
                hot_records["echo"] = np.where(
                    hot_records["doc_id"] == originals["doc_id"],
                    hot_records["start"] - originals["start"],
                    0,
                )
                hot_records["home"][first_indices] = _hash_rows(
                    hot_records["content"][first_indices]
                )
                candidates = np.concatenate(
                    [records.compress(~records["hot"]), hot_records.take(first_indices)]
                )
                self._address(candidates, candidates["home"])
                yield self.excerpts.packets(candidates)
                yield self._to_documents(np.delete(hot_records, first_indices))

    def compare_excerpts(self, records: np.ndarray) -> Iterator[list]:
        """Find duplicates within each home. Homes are sorted by size so that batched suffix arrays have similar lengths."""
        home_ids = np.unique(records["mark"], return_inverse=True)[1]
        home_sizes = np.bincount(home_ids, self._lengths(records)).astype(np.int64)[
            home_ids
        ]
        order = np.argsort(home_sizes << 32 | home_ids)
        is_skewed = (records["hot"] | (home_sizes > self.rules.max_array_bytes))[order]
        duplicates = []
        unresolved = [np.empty(0, self.windows.dtype)]
        for batch in self._whole_homes(records.take(order[~is_skewed])):
            duplicates.append(self._repeats_by_suffix_array(batch))
        for batch in self._whole_homes(records.take(order[is_skewed])):
            is_duplicate_excerpt = _is_later_duplicate(batch)
            windows = self._single_windows(batch.compress(~is_duplicate_excerpt))
            is_duplicate_window = _is_later_duplicate(windows)
            duplicates.append(
                _cast_records(batch, self.places.dtype).compress(is_duplicate_excerpt)
            )
            duplicates.append(
                _cast_records(windows, self.places.dtype).compress(is_duplicate_window)
            )
            unresolved.append(windows.compress(~is_duplicate_window & windows["hot"]))
        yield self._to_documents(*duplicates)
        yield self.windows.packets(np.concatenate(unresolved))

    def compare_windows(self, records: np.ndarray) -> Iterator[list]:
        yield self._to_documents(records.compress(_is_later_duplicate(records)))

    def spans_by_document(self, records: np.ndarray) -> Iterator[list]:
        doc_ids, doc_indices = np.unique(records["doc_id"], return_inverse=True)
        starts = doc_indices << 32 | records["start"]
        counts = records["windows"]
        is_confirmed = records["echo"] == 0
        run_starts = np.sort(starts[is_confirmed])
        run_ends = np.sort((starts + counts)[is_confirmed])
        copy_starts = concat_ranges(starts[~is_confirmed], counts[~is_confirmed])
        source_starts = copy_starts - np.repeat(
            records["echo"][~is_confirmed], counts[~is_confirmed]
        )
        copy_starts = copy_starts[
            np.searchsorted(run_starts, source_starts, "right")
            > np.searchsorted(run_ends, source_starts, "right")
        ]

        starts = np.sort(np.concatenate([run_starts, copy_starts]))
        ends = np.sort(np.concatenate([run_ends - 1, copy_starts])) + self.rules.window
        run_offsets = find_run_offsets(np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[run_offsets[:-1]]
        ends = ends[run_offsets[1:] - 1]
        doc_offsets = find_run_offsets(starts >> 32)
        spans = to_struct_array(start=starts % 2**32, end=ends % 2**32)
        yield [
            doc_ids[starts[doc_offsets[:-1]] >> 32],
            to_list_array(doc_offsets, spans),
        ]

    def _anchored(self, pieces: list[tuple[int, int, bytes]]) -> np.ndarray:
        """Return one record per run of windows with the same anchor. Hash ties go to the leftmost substring."""
        doc_ids, piece_starts, texts = zip(*pieces, strict=True)
        view = sliding_uint64_view(b"".join(texts))
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        hashes = _hash_at(
            view, slice(text_offsets[-1] - self.anchor_bytes + 1), self.anchor_bytes
        )
        sort_keys = hashes & ~_LOW_32_BIT_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, self.anchors_per_window)
        boundaries = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        start_limits = text_offsets[1:] - self.rules.window + 1
        boundaries[text_offsets[:-1]] = boundaries[start_limits] = True
        boundaries = np.flatnonzero(boundaries)
        piece_ids = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
        keys = hashes[(minimizers[boundaries[:-1]] & _LOW_32_BIT_MASK).view(np.int64)]
        in_bounds = boundaries[:-1] < start_limits[piece_ids]
        # In periodic text, the anchor's position shifts with every period but its bytes stay the same.
        run_offsets = find_run_offsets(
            keys, piece_ids, in_bounds, boundaries[:-1] // self.anchors_per_window
        )
        is_valid = in_bounds[run_offsets[:-1]]
        run_starts = run_offsets[:-1][is_valid]

        records = np.zeros(len(run_starts), self.anchors.dtype)
        records["doc_id"], records["windows"] = (
            np.array(doc_ids)[piece_ids[run_starts]],
            np.diff(boundaries[run_offsets])[is_valid],
        )
        records["start"] = (
            boundaries[run_starts]
            + (piece_starts - text_offsets[:-1])[piece_ids[run_starts]]
        )
        self._address(records, keys[run_starts])
        return records

    def _repeats_by_suffix_array(self, records: np.ndarray) -> np.ndarray:
        """Find runs of duplicate windows by building a suffix array over the excerpts of each home."""
        counts = records["windows"].astype(np.int64)
        data = records["content"][self._filled(records)]
        offsets = lengths_to_offsets(self._lengths(records))
        suffixes = sort_by_grouping(data, offsets[find_run_offsets(records["mark"])])
        excerpt_ids = np.full(len(data), -1)
        excerpt_ids[concat_ranges(offsets[:-1], counts)] = offsets_to_segment_ids(
            lengths_to_offsets(counts)
        )
        suffixes = suffixes[excerpt_ids[suffixes] >= 0]

        view = sliding_uint64_view(data.tobytes())
        doc_ids = records["doc_id"][excerpt_ids[suffixes]]
        run_offsets = find_run_offsets(
            *(
                view[offset:][suffixes]
                for offset in _uint64_read_offsets(self.rules.window)
            )
        )
        is_duplicate = np.zeros(len(data) + 1, bool)
        is_duplicate[suffixes + 1] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_offsets[:-1]), np.diff(run_offsets)
        )
        starts, stops = (
            np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
        )
        duplicates = _cast_records(records, self.places.dtype).take(excerpt_ids[starts])
        duplicates["start"], duplicates["windows"] = (
            duplicates["start"] + starts - offsets[excerpt_ids[starts]],
            stops - starts,
        )
        return duplicates

    def _single_windows(self, records: np.ndarray) -> np.ndarray:
        window_offsets = lengths_to_offsets(records["windows"])
        excerpt_ids = offsets_to_segment_ids(window_offsets)
        positions = np.arange(len(excerpt_ids)) - window_offsets[excerpt_ids]
        windows = _cast_records(records, self.windows.dtype).take(excerpt_ids)
        content = sliding_window_view(records["content"], self.rules.window, axis=1)[
            excerpt_ids, positions
        ]
        windows["start"], windows["windows"], windows["content"] = (
            windows["start"] + positions,
            1,
            content,
        )
        self._address(windows, _hash_rows(content))
        return windows

    def _whole_homes(self, records: np.ndarray) -> Iterator[np.ndarray]:
        run_offsets = find_run_offsets(records["mark"])
        for chunk in slice_by_size(
            np.add.reduceat(self._lengths(records), run_offsets[:-1]), _ARRAY_BYTES
        ):
            yield records[run_offsets[chunk.start] : run_offsets[chunk.stop]]

    def _lengths(self, records: np.ndarray) -> np.ndarray:
        return records["windows"].astype(np.int64) + self.rules.window - 1

    def _filled(self, records: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each record's content."""
        return (
            np.arange(self.excerpt_bytes, dtype=np.uint16)
            < self._lengths(records).astype(np.uint16)[:, None]
        )

    def _to_documents(self, *record_arrays: np.ndarray) -> list:
        locations = np.concatenate(
            [_cast_records(records, self.places.dtype) for records in record_arrays]
        )
        locations["bucket"], locations["mark"] = (
            mix64(locations["doc_id"].astype(np.uint64)) % self.buckets,
            0,
        )
        return self.places.packets(locations)

    def _address(self, records: np.ndarray, keys: np.ndarray) -> None:
        """Hash each key into a ``bucket`` and a fingerprint (``mark``) that distinguishes keys within the bucket."""
        keys = mix64(keys)
        records["bucket"], records["mark"] = (
            keys >> np.uint64(32)
        ) % self.buckets, keys & _LOW_32_BIT_MASK
        records["home"] = 0

    def _topic(self, name: str, content_bytes: int) -> Topic:
        fields = [
            ("bucket", "<u4"),
            ("mark", "<u4"),
            ("doc_id", "<i8"),
            ("echo", "<u4"),
            *_LOCATION_DTYPE.descr,
        ]
        fields.append(("content", "u1", (content_bytes,)))
        return Topic(name, np.dtype(fields), self.buckets, self.rules.fan_out)


def _remove_spans(batches: Batches) -> Iterator[list]:
    for rows in rebatch_by_text_size(batches):
        texts, cleaned_texts = to_utf8_bytes(rows["text"]), []
        for text, spans in zip(texts, rows["spans"].to_pylist(), strict=True):
            offsets = [
                0,
                *(offset for span in spans for offset in (span["start"], span["end"])),
                len(text),
            ]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2], strict=True)
                )
            )
        yield [
            rows["doc_id"],
            [len(text) for text in texts],
            rows["spans"],
            cleaned_texts,
        ]


def _assign_content_ids(records: np.ndarray) -> np.ndarray:
    """Dictionary-encode records so that two share an id if and only if their content and length match."""
    content = np.hstack(
        [records["content"], records["windows"].copy().view(np.uint8).reshape(-1, 2)]
    )
    blobs = to_binary_array(
        np.arange(len(records) + 1) * content.shape[1], content.ravel()
    )
    return blobs.dictionary_encode().indices.to_numpy()


def _is_later_duplicate(records: np.ndarray) -> np.ndarray:
    """Return a mask of the records whose content also appears in a record with a smaller ``doc_id``."""
    content_ids = _assign_content_ids(records)
    min_doc_ids = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, records["doc_id"].copy())
    return records["doc_id"] > min_doc_ids[content_ids]


def _cast_records(records: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Convert records to ``dtype``, copying all shared fields except ``content``."""
    result = np.zeros(len(records), dtype)
    for name in set(dtype.names) & set(records.dtype.names) - {"content"}:
        result[name] = records[name]
    return result


def _hash_rows(content: np.ndarray) -> np.ndarray:
    return _hash_at(
        sliding_uint64_view(content.tobytes()),
        slice(0, content.size, content.shape[1]),
        content.shape[1],
    )


def _hash_at(view: np.ndarray, starts: slice, size: int) -> np.ndarray:
    hashes = view[starts] * GOLDEN_GAMMA
    for offset in _uint64_read_offsets(size)[1:]:
        hashes ^= hashes >> np.uint64(29)
        hashes += view[offset:][starts]
        hashes *= GOLDEN_GAMMA
    return hashes


def _uint64_read_offsets(size: int) -> list[int]:
    """Return the offsets of the 8-byte reads that cover exactly ``size`` bytes."""
    return [*range(0, size - 8, 8), size - 8]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values

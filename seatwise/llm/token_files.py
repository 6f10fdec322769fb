"""Write and read token ids as compact binary training files with block-level random access.

The corpus is range-partitioned by ``doc_id``, and each non-empty partition is written to one file::

    blocks          for each block: its planes in order, one zstandard frame per plane
    chunk index     for each block: offset (u64), id count (u32), plane count (u32), and 32 frame sizes (u32)
    document index  for each document: doc_id (i64), id count (i64), whether doc_id is non-null (u8)
    trailer         block count (u64), document count (u64), ids per block (u32), bits per plane (u32), "SWPLANE1"

Numbers are little-endian. Plane p of a block holds bit p, or byte p, of each id, which groups the nearly
constant high bits together; all-zero planes above a block's largest id are omitted. Only the last block of
a file may be partial. ``manifest.parquet`` lists the files and their offsets in the global token stream. It
is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import posixpath
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64, zeroifnull

from seatwise.errors import InputError, JobError
from seatwise.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_size
from seatwise.llm.runtime import (
    Batches,
    create_file,
    select_id_and_text,
    map_batches,
    open_file,
    distribute_work,
    materialize_at,
    rebatch_by_text_size,
    require_empty_folder,
    to_utf8_bytes,
)
from seatwise.llm.tokenizing import Vocabulary, encoder_for
from seatwise.sources.folders import Location

MAGIC = b"SWPLANE1"
MANIFEST = "manifest.parquet"

_CHUNK_DTYPE = np.dtype(
    [("offset", "<u8"), ("ids", "<u4"), ("planes", "<u4"), ("sizes", "<u4", 32)]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("ids", "<i8"), ("has_id", "?")])
_TRAILER = struct.Struct("<QQII8s")
_MANIFEST_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_bytes long"
)
_ENCODE_BYTES = 4 * 2**20
_READ_IDS = 2**21


@dataclass(frozen=True)
class TokenFileLayout:
    """Block and compression settings. ``plane_bits`` is 1 for bit planes or 8 for byte planes."""

    block_ids: int = 2**16
    plane_bits: int = 8
    compression_level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise JobError(
                "A plane holds 1 or 8 bits of each id, and a block at least one id"
            )


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize documents, write them to a new directory in ascending ``doc_id`` order, and return the manifest.

    Null or empty text produces only the end-of-document id. Long texts are not truncated, and rows are not
    deduplicated. Null ids sort last, and ties on ``doc_id`` are broken by a hash of the text. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = require_empty_folder(spark, output_dir)
    output_path = folder.path
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)

    def write_partition(batches: Batches) -> Iterator[list]:
        text_batches = rebatch_by_text_size(batches, _ENCODE_BYTES)
        if (first_batch := next(text_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        encoder = encoder_for(broadcast_vocabulary.value)
        filename = f"tokens-{partition_id:06d}.bin"
        with create_file(posixpath.join(output_path, filename)) as stream:
            writer = _TokenFileWriter(stream, layout)
            for batch in chain([first_batch], text_batches):
                writer.add(
                    batch["doc_id"], *encoder.encode(to_utf8_bytes(batch["text"]))
                )
            totals = writer.finish()
        yield [[value] for value in (partition_id, filename, *totals)]

    # Use the input partition id as the last range key to spread heavily duplicated rows across files.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash"]
    sorted_df = (
        select_id_and_text(documents)
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    files_df = map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize_at(
        files_df.withColumn(
            "start", zeroifnull(F.sum("n_tokens").over(preceding_window))
        ),
        folder / MANIFEST,
    )


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column with one little-endian unsigned 32-bit integer per token.
    """
    input_path = Location(spark, input_dir).qualified()

    def read_files(batches: Batches) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(posixpath.join(input_path, entry["file"])) as stream:
                file = TokenFile(stream)
                offsets = lengths_to_offsets(file.documents["ids"])
                for doc_slice in slice_by_size(file.documents["ids"], _READ_IDS):
                    documents, starts = (
                        file.documents[doc_slice],
                        offsets[doc_slice.start : doc_slice.stop + 1],
                    )
                    ids = to_binary_array(
                        starts - starts[0], file.ids(starts[0], starts[-1])
                    )
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    yield [doc_ids, entry["start"] + starts[:-1], np.diff(starts), ids]

    manifest_df = spark.read.schema("file string, start long").parquet(
        posixpath.join(input_path, MANIFEST)
    )
    return map_batches(
        distribute_work(manifest_df),
        read_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """Random-access reader for one token file, for use in Spark tasks and training data loaders."""

    def __init__(self, stream: pa.NativeFile) -> None:
        trailer_offset = stream.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := stream.read_at(_TRAILER.size, trailer_offset)
        ).endswith(MAGIC):
            raise InputError("Not a token file, or one that was cut short")
        n_blocks, n_documents, self.block_ids, self.plane_bits, _ = _TRAILER.unpack(
            trailer
        )
        index_size = (
            n_blocks * _CHUNK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index = stream.read_at(index_size, trailer_offset - index_size)
        self.chunks = np.frombuffer(index, _CHUNK_DTYPE, n_blocks)
        self.documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_documents, self.chunks.nbytes
        )
        self._stream = stream
        self._codec = zstandard.ZstdDecompressor()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return this file's token ids in ``[start, stop)``, reading only the blocks that contain them."""
        first_block = start // self.block_ids
        blocks = [
            self._block(chunk)
            for chunk in self.chunks[first_block : -(-stop // self.block_ids)]
        ]
        base_offset = first_block * self.block_ids
        return np.concatenate([np.empty(0, "<u4"), *blocks])[
            start - base_offset : stop - base_offset
        ]

    def _block(self, chunk: np.void) -> np.ndarray:
        offsets = lengths_to_offsets(chunk["sizes"][: chunk["planes"]])
        frames = self._stream.read_at(offsets[-1], chunk["offset"])
        ids = np.zeros(chunk["ids"], "<u4")
        for plane_index in range(chunk["planes"]):
            plane = np.frombuffer(
                self._codec.decompress(
                    frames[offsets[plane_index] : offsets[plane_index + 1]]
                ),
                np.uint8,
            )
            values = (
                np.unpackbits(plane, count=len(ids)) if self.plane_bits == 1 else plane
            )
            ids |= values.astype("<u4") << (plane_index * self.plane_bits)
        return ids


class _TokenFileWriter:
    def __init__(self, stream: pa.NativeFile, layout: TokenFileLayout) -> None:
        self._stream, self._layout = stream, layout
        self._codec = zstandard.ZstdCompressor(
            layout.compression_level, write_checksum=True
        )
        self._waiting = np.empty(0, np.uint32)
        self._chunks: list[tuple] = []
        self._documents: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray) -> None:
        has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), token_counts, has_id], _DOCUMENT_DTYPE
            )
        )
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> tuple[int, int, int]:
        """Flush buffered ids, write the indexes and trailer, and return the document, token and byte counts."""
        if len(self._waiting):
            self._write_block()
        documents = np.concatenate(self._documents)
        layout = self._layout
        self._stream.write(
            np.array(self._chunks, _CHUNK_DTYPE).tobytes() + documents.tobytes()
        )
        self._stream.write(
            _TRAILER.pack(
                len(self._chunks),
                len(documents),
                layout.block_ids,
                layout.plane_bits,
                MAGIC,
            )
        )
        return len(documents), int(documents["ids"].sum()), self._stream.tell()

    def _write_block(self) -> None:
        ids, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        offset = self._stream.tell()
        plane_bits = self._layout.plane_bits
        frame_sizes = np.zeros(32, np.uint32)
        shifts = range(0, int(ids.max()).bit_length(), plane_bits)
        for plane_index, shift in enumerate(shifts):
            values = (ids >> shift).astype(np.uint8)
            frame_sizes[plane_index] = self._stream.write(
                self._codec.compress(
                    np.packbits(values & 1) if plane_bits == 1 else values
                )
            )
        self._chunks.append((offset, len(ids), len(shifts), frame_sizes))

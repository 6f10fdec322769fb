"""A size-limited, per-worker cache of word encodings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatwise.llm.arrays import from_binary_array

# Per-entry overhead: one key and two offsets.
_ENTRY_BYTES = 16


class WordCache:
    """Caches up to ``max_bytes`` of words and token ids. Buffers are filled in place and use no pages until written.

    Words are looked up by hash and verified byte for byte, so a hash collision only causes re-encoding. Keys are
    kept sorted, with the hash in the high bits and the word's insertion index in the low bits.
    """

    def __init__(self, max_bytes: int) -> None:
        capacity = max_bytes // _ENTRY_BYTES + 1
        self._limit, self._count = max_bytes, 0
        self._place_bits = np.uint64(2 ** capacity.bit_length() - 1)
        self._keys = np.zeros(capacity, np.uint64)
        self._words = _BlobBuffer(capacity, max_bytes)
        self._ids = _BlobBuffer(capacity, max_bytes)

    def ids_of(
        self,
        words: pa.Array,
        hashes: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the token ids for an array of distinct words, calling ``encode`` on cache misses."""
        keys = hashes & ~self._place_bits
        sort_order = np.argsort(keys)
        key_positions = np.empty(len(keys), np.int64)
        key_positions[sort_order] = np.searchsorted(
            self._keys[: self._count], keys[sort_order]
        )
        indices = self._keys[key_positions] ^ keys
        indices = pa.array(
            indices, mask=(key_positions == self._count) | (indices > self._place_bits)
        )
        miss_mask = pc.not_equal(
            self._words.take(self._count, indices), words
        ).fill_null(True)
        uncached_words = words.filter(miss_mask)
        new_ids = encode(uncached_words)
        ids = pc.replace_with_mask(
            self._ids.take(self._count, indices), miss_mask, new_ids
        )
        self._remember(
            keys[miss_mask.to_numpy(zero_copy_only=False)], uncached_words, new_ids
        )
        return ids

    def _remember(self, keys: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        entry_sizes = (
            pc.binary_length(words).to_numpy()
            + pc.binary_length(ids).to_numpy()
            + _ENTRY_BYTES
        )
        if entry_sizes.sum() > self._room():
            self._forget_newer_half()
        start = self._count
        n_to_insert = int(
            np.searchsorted(np.cumsum(entry_sizes), self._room(), "right")
        )
        self._count += n_to_insert
        self._words.put(start, words[:n_to_insert])
        self._ids.put(start, ids[:n_to_insert])
        self._keys[start : self._count] = np.sort(
            keys[:n_to_insert] | np.arange(start, self._count, dtype=np.uint64)
        )
        # A stable sort merges the two sorted runs.
        self._keys[: self._count].sort(kind="stable")

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the entries, since frequent words tend to be cached early."""
        keys = self._keys[: self._count]
        self._count //= 2
        self._keys[: self._count] = keys[(keys & self._place_bits) < self._count]

    def _room(self) -> int:
        count = self._count
        return (
            self._limit
            - count * _ENTRY_BYTES
            - int(self._words.bounds[count])
            - int(self._ids.bounds[count])
        )


class _BlobBuffer:
    """Stores byte strings contiguously in a fixed-size buffer."""

    def __init__(self, capacity: int, size: int) -> None:
        self.bounds = np.zeros(capacity, np.int32)
        self._data = np.empty(size, np.uint8)

    def put(self, start: int, blobs: pa.Array) -> None:
        offsets, data = from_binary_array(blobs, np.uint8)
        base_offset = int(self.bounds[start])
        self.bounds[start : start + len(offsets)] = base_offset + offsets
        self._data[base_offset : base_offset + len(data)] = data

    def take(self, count: int, indices: pa.Array) -> pa.Array:
        """Return the strings at ``indices`` among the first ``count`` entries. Null indices produce nulls."""
        blobs = pa.Array.from_buffers(
            pa.binary(),
            count,
            [None, pa.py_buffer(self.bounds), pa.py_buffer(self._data)],
        )
        return blobs.take(indices).cast(pa.large_binary())

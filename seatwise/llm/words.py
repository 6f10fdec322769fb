"""Vectorized word splitting for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from seatwise.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word spans in the concatenated bytes of a batch of texts. Text i has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> Words:
        """Split texts on ``separators``, which must include the line feed. ``lower`` affects only ASCII letters."""
        data = b"\n".join([b"", *texts, b""])
        word_mask = np.frombuffer(
            data.translate(_build_word_byte_mask(separators)), bool
        )
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        starts = edges[::2] + 1
        bounds = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            data.lower() if lower else data,
            word_mask,
            starts,
            edges[1::2] - edges[::2],
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        return to_binary_array(
            lengths_to_offsets(self.lengths),
            np.frombuffer(self.data, np.uint8)[self.inside],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across processes."""
        chunks = sliding_uint64_view(self.data)
        hashes = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(hashes + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending_indices = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending_indices] - offset
            chunk = (
                chunks[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index, start, length in zip(
            pending_indices,
            self.starts[pending_indices],
            self.lengths[pending_indices],
            strict=True,
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + length])
        return hashes


@cache
def _build_word_byte_mask(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))

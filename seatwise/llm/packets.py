"""Shuffle small fixed-size records by bucket without creating a Spark row per record.

Substring deduplication shuffles one record for every few bytes of the corpus. As rows, these would be several times
the size of the corpus, so each task sorts its records by bucket and emits one compressed packet per bucket.
With more than ``fan_out`` buckets, packets would shrink to single records, so they are first shuffled by bucket
range and then repacked. This costs one extra shuffle for each factor of ``fan_out``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from seatwise.llm.arrays import find_run_offsets
from seatwise.llm.runtime import map_groups

PACKET_SCHEMA = "topic string, bucket long, numbers binary, content binary"

Handler = Callable[[np.ndarray], Iterable[list]]


@dataclass(frozen=True)
class Topic:
    """A named record stream. Its dtype must have a ``bucket`` field and end with a raw-bytes ``content`` field."""

    name: str
    dtype: np.dtype
    buckets: int
    fan_out: int

    def packets(self, records: np.ndarray) -> list:
        """Serialize records into columns matching ``PACKET_SCHEMA``."""
        return self._pack(self._widths()[0], records)[0]

    def by_bucket(
        self, packets: DataFrame, handler: Handler, schema: str = PACKET_SCHEMA
    ) -> DataFrame:
        """Apply ``handler`` to the records of each bucket. Packets of other topics pass through unchanged."""
        for width in self._widths()[1:]:
            packets = map_groups(
                packets,
                ["topic", "bucket"],
                partial(self._open, partial(self._pack, width)),
                PACKET_SCHEMA,
            )
        return map_groups(
            packets, ["topic", "bucket"], partial(self._open, handler), schema
        )

    def _widths(self) -> list[int]:
        """Return the number of buckets per packet for each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _pack(self, width: int, records: np.ndarray) -> list[list]:
        """Compress records into one packet per range of ``width`` buckets.

        Numeric fields are stored by byte plane. A packet's target bucket within its range depends only on its records.
        """
        records = records.take(
            np.argsort(
                (records["bucket"] // width % self.fan_out).astype(np.uint16),
                kind="stable",
            )
        )
        record_bytes = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        content_offset = self.dtype.fields["content"][1]
        buckets = records["bucket"].astype(np.int64)
        offsets = find_run_offsets(buckets // width)
        compressor = zstandard.ZstdCompressor(1)
        target_buckets = (
            buckets[offsets[:-1]] // width * width
            + np.add.reduceat(buckets, offsets[:-1]) % width
        )
        headers = [
            compressor.compress(record_bytes[start:stop, :content_offset].T.tobytes())
            for start, stop in pairwise(offsets)
        ]
        contents = [
            compressor.compress(record_bytes[start:stop, content_offset:].tobytes())
            for start, stop in pairwise(offsets)
        ]
        return [[[self.name] * len(target_buckets), target_buckets, headers, contents]]

    def _open(self, handler: Handler, packets: pa.Table) -> Iterable[list]:
        if packets["topic"][0].as_py() != self.name:
            return [batch.columns for batch in packets.to_batches()]
        decompressor = zstandard.ZstdDecompressor()
        content_offset = self.dtype.fields["content"][1]
        chunks = []
        for header, content in zip(
            packets["numbers"].to_pylist(), packets["content"].to_pylist(), strict=True
        ):
            header_bytes = (
                np.frombuffer(decompressor.decompress(header), np.uint8)
                .reshape(content_offset, -1)
                .T
            )
            chunks.append(
                np.hstack(
                    [
                        header_bytes,
                        np.frombuffer(
                            decompressor.decompress(content), np.uint8
                        ).reshape(len(header_bytes), -1),
                    ]
                )
            )
        return handler(np.concatenate(chunks).ravel().view(self.dtype))

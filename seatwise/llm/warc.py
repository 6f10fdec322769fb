"""Read and write web archives (WARC, ISO 28500) as DataFrames.

Each record is a row with ``header`` (the version line and named fields, as text) and ``block`` (the content).
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract

from seatwise.errors import InputError
from seatwise.llm.runtime import (
    Batches,
    create_file,
    map_batches,
    open_file,
    materialize_at,
    require_empty_folder,
)

Fields = list[tuple[str, str]]
Record = tuple[str, bytes]

RECORD_SCHEMA = "header string, block binary"
MANIFEST = "manifest.parquet"

_BATCH_BYTES = 2**22
_MAX_LINE_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH_PATTERN = re.compile(
    r"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


def header_field(name: str) -> Column:
    """Extract the first value of a named field from ``header``, or null if it is missing or empty."""
    return nullif(
        regexp_extract("header", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped ``.warc`` files under ``path``, streaming files of any size.

    A truncated or invalid archive fails the job with an error that names the file.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc*", recursiveFileLookup=True
    )
    return map_batches(reader.load(path).select("path"), _read_files, RECORD_SCHEMA)


def write_archives(
    records: DataFrame, output_dir: str, extension: Column | None = None, level: int = 1
) -> DataFrame:
    """Write one file per partition and ``extension`` to a new directory, with one gzip member per record.

    Rows with a null header are skipped, and null blocks are written as empty. Returns the manifest, with ``file``,
    ``n_records`` and ``n_bytes``. The manifest is written last, so a directory without it is incomplete.
    """
    folder = require_empty_folder(records.sparkSession, output_dir)
    extension = (lit("warc.gz") if extension is None else extension).alias("extension")
    valid_df = records.filter(col("header").isNotNull()).select(
        extension, col("header").cast("binary"), "block"
    )
    files_df = map_batches(
        valid_df,
        partial(_write_files, folder.path, level),
        "file string, n_records long, n_bytes long",
    )
    return materialize_at(files_df, folder / MANIFEST)


def parse_fields(header: str) -> Fields:
    """Parse the fields after the first line of a WARC or HTTP header, preserving order and duplicates."""
    unfolded = (
        _HEADER_FOLD_PATTERN.sub(" ", header)
        if "\n " in header or "\n\t" in header
        else header
    )
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]


def build_record(fields: Fields, block: bytes) -> Record:
    """Build a WARC record, appending the block's digest and length to the given header fields."""
    lines = [f"{name}: {value}" for name, value in fields]
    lines += [
        f"WARC-Block-Digest: {compute_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *lines]), block


def compute_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def batch_records(records: Iterable[Record]) -> Iterator[list]:
    """Group records into columnar batches, yielding each once it reaches the size threshold."""
    headers, blocks, batch_bytes = [], [], 0
    for header, block in records:
        headers.append(header)
        blocks.append(block)
        batch_bytes += len(header) + len(block)
        if batch_bytes >= _BATCH_BYTES:
            yield [headers, blocks]
            headers, blocks, batch_bytes = [], [], 0
    yield [headers, blocks]


def _read_files(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_file(path) as file:
                stream = (
                    pa.CompressedInputStream(file, "gzip")
                    if path.endswith(".gz")
                    else file
                )
                try:
                    yield from batch_records(
                        _parse_records(io.BufferedReader(stream, 2**20))
                    )
                except (OSError, ValueError) as error:
                    raise InputError(f"{path}: {error}") from error


def _parse_records(stream: io.BufferedReader) -> Iterator[Record]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        lines = [line]
        while (line := stream.readline(_MAX_LINE_BYTES)) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        header = b"".join(lines).rstrip(b"\r\n").decode(errors="replace")
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError("a record is cut short")
        yield header, block


def _write_files(output_dir: str, level: int, batches: Batches) -> Iterator[list]:
    partition_id = TaskContext.get().partitionId()
    streams = {}
    record_counts = Counter()
    with ExitStack() as stack:
        for batch in batches:
            for extension, header, block in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                filename = f"records-{partition_id:06d}.{extension}"
                if filename not in streams:
                    streams[filename] = stack.enter_context(
                        create_file(posixpath.join(output_dir, filename))
                    )
                streams[filename].write(
                    zlib.compress(
                        b"%b\r\n\r\n%b\r\n\r\n" % (header, block or b""),
                        level,
                        _GZIP_WBITS,
                    )
                )
                record_counts[filename] += 1
        file_sizes = [stream.tell() for stream in streams.values()]
    yield [list(streams), [record_counts[filename] for filename in streams], file_sizes]

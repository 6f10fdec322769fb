"""Helpers for running vectorized code in Spark tasks and storing intermediate tables and files."""

from __future__ import annotations

import io
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from seatwise.errors import OutputError
from seatwise.llm.arrays import find_run_offsets, slice_by_size
from seatwise.llm.worker_memory import running
from seatwise.sources.folders import Location, create_scratch_folder

CHUNK_BYTES = 2**19
_ROW_OVERHEAD = 256
_MAX_TASKS = 100_000

Batches = Iterable[pa.RecordBatch]


def make_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded chunks of whole UTF-8 texts. Nulls are passed as empty."""
    _ship_library(SparkSession.active().sparkContext)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_column(column: pa.Array) -> pa.Array:
        with running(func):
            chunks = [
                func(to_utf8_bytes(column[rows]))
                for rows in slice_by_size(_estimate_row_bytes(column), chunk_bytes)
            ]
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    return arrow_udf(process_column, data_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns, which are cast to ``schema``."""
    _ship_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        with running(func):
            yield from _to_record_batches(func(batches), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but group by ``keys`` and call ``func`` once per group. Each group must fit in memory."""
    _ship_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(func(group), arrow_schema), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def distribute_work(work_df: DataFrame) -> DataFrame:
    """Repartition a small table of expensive work items, such as a list of files, to about one row per task."""
    return work_df.repartition(min(max(work_df.count(), 1), _MAX_TASKS))


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for a null."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def rebatch_by_text_size(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so each batch has about ``chunk_bytes`` in its ``text`` column. Texts are never split."""
    return rebatch(
        batches, lambda table: _estimate_row_bytes(table["text"]), chunk_bytes
    )


def rebatch(
    batches: Batches, get_row_sizes: Callable[[pa.Table], np.ndarray], max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches whose row sizes sum to at most ``max_size``, regardless of the input batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        chunks = [
            table[rows].to_batches()
            for rows in slice_by_size(get_row_sizes(table), max_size)
        ]
        pending = chunks.pop() if chunks else []
        yield from map(pa.concat_batches, chunks)
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no group spans two batches. Each group must fit in memory."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return documents_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage, so it survives executor loss and the planner knows its size."""
    return materialize_at(df, create_scratch_folder(df.sparkSession, purpose))


def materialize_at(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet(folder.path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def require_empty_folder(spark: SparkSession, path: str) -> Location:
    """Return the fully qualified output folder. Nothing is overwritten, so it must be new or empty."""
    folder = Location(spark, Location(spark, path).qualified())
    if folder.children():
        raise OutputError(f"{path} is not empty; write to a new folder")
    return folder


def open_file(address: str) -> pa.NativeFile:
    """Open a file on shared storage from inside a task."""
    file_system, path = _resolve(address)
    return file_system.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file from inside a task and rename it on success, so a failed task leaves only a hidden temp file."""
    file_system, path = _resolve(address)
    folder, name = posixpath.split(path)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def read_parquet_folder(address: str) -> pa.Table:
    """Read a Parquet folder on shared storage from inside a task. The table must fit in memory."""
    file_system, path = _resolve(address)
    return pq.read_table(
        path, filesystem=file_system, partitioning=None, use_threads=False
    )


def _to_record_batches(
    results: Iterable[list], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_arrays(columns, schema=schema)
        for columns in results
        if len(columns[0])
    )


def _resolve(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def _estimate_row_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD
    )


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files("seatwise"), "seatwise")
    target = (
        create_scratch_folder(SparkSession.active(), "library") / "seatwise-sources.zip"
    )
    target.create_bytes(buffer.getvalue())
    context.addPyFile(target.qualified())


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

"""Locate and read input tables in batch or streaming mode.

Each table is stored in the input folder as ``<name>.parquet`` or ``<name>.csv``, either a file or a folder.
A Parquet folder may be partitioned, for example by month.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from seatwise.errors import InputError
from seatwise.session import map_concurrently
from seatwise.sources.files import (
    CSV_READ_OPTIONS,
    read_csv_header,
    read_csv,
    read_parquet,
)
from seatwise.sources.folders import Location, fingerprint_files
from seatwise.sources.schemas import FEEDS, Feed, Table

# Maps stored types to the types Spark can losslessly read them as.
_COMPATIBLE_TYPES = {"int": "bigint", "float": "double", "timestamp": "timestamp_ntz"}


def find(spark: SparkSession, input_dir: str, table: Table) -> Location | None:
    """Return a table's location in the input folder, or None if it is missing."""
    candidates = (
        Location(spark, input_dir) / f"{table.name}.{extension}"
        for extension in ("parquet", "csv")
    )
    return next((location for location in candidates if location.exists()), None)


def locate(spark: SparkSession, input_dir: str, table: Table) -> Location:
    """Return a table's location in the input folder, raising ``InputError`` if it is missing."""
    location = find(spark, input_dir, table)
    if location is None:
        raise InputError(
            f"{input_dir} holds neither {table.name}.parquet nor {table.name}.csv"
        )
    return location


def read_table(
    spark: SparkSession, input_dir: str, table: Table, only: Column | None = None
) -> DataFrame:
    """Read a table with its declared schema. The optional ``only`` filter may reference ``_metadata``."""
    location = locate(spark, input_dir, table)
    if _is_csv(location):
        df = _with_load_time(read_csv(location, table.csv_schema), table)
    else:
        _require_columns(location, table)
        df = read_parquet(location, table.schema)
    return df if only is None else df.filter(only)


def read_feeds(
    spark: SparkSession,
    input_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    only: Column | None = None,
) -> dict[Feed, DataFrame]:
    """Read the given monthly feeds (usage, support and billing by default)."""
    return {feed: read_table(spark, input_dir, feed, only) for feed in feeds}


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    location = locate(spark, input_dir, table)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    source_path = (
        location.path
        if location.is_folder()
        else f"{location.path[:-1]}[{location.path[-1]}]"
    )
    reader = stream_reader(spark, max_files_per_batch)
    if _is_csv(location):
        return _with_load_time(
            reader.schema(table.csv_schema)
            .options(**CSV_READ_OPTIONS)
            .csv(source_path),
            table,
        )
    _require_columns(location, table)
    return reader.schema(table.schema).parquet(source_path)


def stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


def input_fingerprint(
    spark: SparkSession, input_dir: str, tables: Iterable[Table]
) -> str:
    """Return a fingerprint that changes whenever any of the tables' files changes.

    Compute it before reading the tables so that it is never newer than the data read.
    """
    return fingerprint_files([locate(spark, input_dir, table) for table in tables])


def check_schemas(spark: SparkSession, input_dir: str, tables: Iterable[Table]) -> None:
    """Validate tables against their declared schemas, raising one ``InputError`` that lists all mismatches."""
    results = map_concurrently(
        spark,
        lambda table: _find_schema_mismatches(locate(spark, input_dir, table), table),
        tables,
    )
    mismatches = [
        mismatch for table_mismatches in results for mismatch in table_mismatches
    ]
    if mismatches:
        raise InputError("; ".join(mismatches))


def _find_schema_mismatches(location: Location, table: Table) -> list[str]:
    if _is_csv(location):
        header = read_csv_header(location)
        expected = table.csv_schema.names
        return (
            []
            if header == expected
            else [f"{table.name} has the header {header}, expected {expected}"]
        )
    stored_types = _parquet_types(location)
    return [
        f"{table.name}.{name} is {stored_types.get(name, 'missing')}, expected {data_type.simpleString()}"
        for name, data_type in table.types.items()
        if data_type.simpleString()
        not in (stored_types.get(name), _COMPATIBLE_TYPES.get(stored_types.get(name)))
    ]


@lru_cache
def _require_columns(location: Location, table: Table) -> None:
    """Check once per session for missing columns, which Spark would silently read as nulls."""
    stored_types = _parquet_types(location)
    missing_columns = [name for name in table.columns if name not in stored_types]
    if stored_types and missing_columns:
        raise InputError(f"{location.path} lacks {', '.join(missing_columns)}")


def _parquet_types(location: Location) -> dict[str, str]:
    """Return the column types from one Parquet file's footer, or an empty dict if the table has no files yet."""
    try:
        return dict(location.spark.read.parquet(location.path).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}


def _is_csv(location: Location) -> bool:
    return location.path.endswith(".csv")


def _with_load_time(df: DataFrame, table: Table) -> DataFrame:
    """Add ``loaded_at``, which CSV feeds lack, from the file modification time so newer files take precedence."""
    if not isinstance(table, Feed):
        return df
    return df.withColumn(
        "loaded_at", col("_metadata.file_modification_time").cast("timestamp_ntz")
    )

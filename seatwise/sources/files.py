"""Readers and writers for CSV with headers, Parquet and plain text."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from seatwise.errors import OutputError
from seatwise.functions.text import DATE_FORMAT
from seatwise.session import create_literal_df
from seatwise.sources.folders import Location

# RFC 4180 quoting, preserving whitespace, backslashes and control characters.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads unquoted empty fields and any value equal to nullValue as null. Setting nullValue to a
# random sentinel preserves quoted empty fields as empty strings.
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Multiline CSV is not splittable, so keep each file small enough for a single task to read.
_ROWS_PER_CSV_FILE = 2_000_000

# Prefixes of the files and folders that Spark writers create, including during incomplete writes.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging-",
)


def read_csv(location: Location, schema: StructType | None = None) -> DataFrame:
    """Read CSV, failing on a header mismatch or malformed value. Without a schema, infer one in an extra pass."""
    reader = location.spark.read.options(**CSV_READ_OPTIONS)
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", True)
    ).csv(location.path)


def read_csv_header(location: Location) -> list[str]:
    """Return the column names from the CSV header."""
    return location.spark.read.options(**CSV_READ_OPTIONS).csv(location.path).columns


def create_overwrite_writer(
    df: DataFrame, location: Location, *partition_by: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if the target contains anything other than previous Spark output."""
    if location.exists():
        _require_safe_overwrite(location, partition_by)
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_csv(df: DataFrame, location: Location) -> DataFrame:
    """Overwrite ``location`` with CSV files, including headers, and return the data read back from storage."""
    options = {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": _ROWS_PER_CSV_FILE}
    create_overwrite_writer(df, location).options(**options).csv(location.path)
    return read_csv(location, df.schema)


def read_parquet(location: Location, schema: StructType) -> DataFrame:
    return location.spark.read.schema(schema).parquet(location.path)


def write_parquet(df: DataFrame, location: Location) -> DataFrame:
    """Overwrite ``location`` with Parquet files and return the data read back from storage."""
    create_overwrite_writer(df, location).parquet(location.path)
    return read_parquet(location, df.schema)


def write_report(report: str, location: Location) -> None:
    """Overwrite the folder at ``location`` with a single text file containing the report."""
    create_overwrite_writer(
        create_literal_df(location.spark, [(report,)], "report string"), location
    ).text(location.path)


def _require_safe_overwrite(location: Location, partition_by: Sequence[str]) -> None:
    if not location.is_folder():
        raise OutputError(
            f"{location.path} is a file that no job wrote; move it or write to another folder"
        )
    for name in location.children():
        if partition_by and name.startswith(f"{partition_by[0]}="):
            _require_safe_overwrite(location / name, partition_by[1:])
        elif not name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise OutputError(
                f"{location.path} holds {name}, which no job wrote; move it or write to another folder"
            )

"""Helpers for running the SQL specifications in DuckDB and comparing Spark results against them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from seatwise.specifications import statements, resolve_dependencies

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class ExpectedResults:
    """Evaluates the SQL specifications over an input directory, with optional per-table filters."""

    def __init__(
        self, input_dir: str, filters: Mapping[str, str] | None = None
    ) -> None:
        self.db = duckdb.connect()
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            condition = (filters or {}).get(path.stem, "true")
            self.db.execute(
                f"CREATE TABLE {path.stem} AS FROM read_parquet(?) WHERE {condition}",
                [str(files)],
            )

    def __getitem__(self, name: str) -> duckdb.DuckDBPyRelation:
        """Return an input table or a specification's result, materializing dependencies as needed."""
        for spec_name in resolve_dependencies(name) if name in statements() else []:
            self.db.execute(
                f"CREATE TABLE IF NOT EXISTS {spec_name} AS {statements()[spec_name]}"
            )
        return self.db.table(name)

    def records(self, name: str) -> list[dict[str, Any]]:
        table = self[name]
        return [dict(zip(table.columns, row)) for row in table.fetchall()]


def assert_matches(
    actual_df: DataFrame, expected: duckdb.DuckDBPyRelation, tolerance: float = 1e-12
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual_df.dtypes} != {expected.columns} as {types}"
    assert_same_rows(actual_df.collect(), expected.fetchall(), tolerance)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def collect_by_key(df: DataFrame, key: str = "company_id") -> dict[Any, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}


def max_rows_per_task(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def _values_match(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: Sequence) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]

"""Helpers for building small input tables in tests."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from seatwise.session import create_literal_df
from seatwise.settings import Calendar
from seatwise.sources.schemas import Table

Record = dict[str, Any]


def month(offset: int) -> date:
    """Return the month at ``offset`` from January 2025, the last month of the default calendar."""
    return Calendar().month(offset)


def account(company_id: str, **values: Any) -> Record:
    return {
        "company_id": company_id,
        "seats_licensed": 10,
        "signup_date": month(-12),
        "is_churned": 0,
        **values,
    }


def make_delivery(
    company_id: str, offset: int, delay_days: float = 1, **measures: Any
) -> Record:
    """Build a monthly feed record loaded ``delay_days`` days after the end of its month."""
    loaded_at = datetime.fromordinal(month(offset + 1).toordinal()) + timedelta(
        days=delay_days
    )
    return {
        "company_id": company_id,
        "month": month(offset),
        "loaded_at": loaded_at,
        **measures,
    }


def make_csv_records(
    file_name: str, table: Table, lines: Iterable[str], first_line_no: int = 1
) -> list[Record]:
    return [
        {"file_name": file_name, "line_no": line_no, "feed": table.name, "line": line}
        for line_no, line in enumerate(lines, start=first_line_no)
    ]


def make_csv_header(table: Table) -> str:
    return ",".join(table.csv_schema.names)


def make_df(spark: SparkSession, table: Table, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return create_literal_df(
        spark,
        [[record.get(name) for name in table.columns] for record in records],
        table.schema,
    )


def write_tables(input_dir: Path, tables: Mapping[Table, Iterable[Record]]) -> str:
    """Append one Parquet file of records to each given table under ``input_dir``."""
    for table, records in tables.items():
        table_dir = input_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(input_dir)

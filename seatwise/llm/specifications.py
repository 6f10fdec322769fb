"""Brute-force DuckDB reference queries that define the expected output of two corpus jobs."""

from importlib.resources import files

_SQL_DIR = files("seatwise.llm") / "sql"

NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text("utf-8")
BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text("utf-8")

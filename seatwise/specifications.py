"""Reference SQL statements that define each job's expected output, in DuckDB's dialect.

They are written for clarity rather than speed, independently of the Spark code, and the tests compare job
output against them. Each is stored in the ``sql`` folder of its job's package and reads the input tables by
name. A ``-- uses: a, b`` line declares dependencies on other statements, which become available as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("seatwise.plans", "seatwise.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the raw SQL of every statement, keyed by name."""
    paths = [
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    ]
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    direct_deps = [
        part.strip()
        for line in _USES_PATTERN.findall(statements()[name])
        for part in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{statements()[dep]})"
        for dep in resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

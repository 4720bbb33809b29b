"""DuckDB SQL reference implementations of the exact queries, used to validate Spark results on small datasets.

The statements are stored in each package's `sql` folder and reference the raw tables by name. A statement declares
its dependencies on other statements in a `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    return sorted(_load_statements())


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def inline_dependencies(sql: str) -> str:
    """Make the SQL self-contained by prepending its transitive dependencies as CTEs."""
    dependencies = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        dependencies[name] = _parse_dependencies(_load_statements()[name])
        pending += dependencies[name]
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the SQL for the named query with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])

"""Reference SQL queries for validating job results with DuckDB.

Each query is named after its job, lives in the `sql` folder next to the job's module, and reads the
snapshot's tables as views. A `-- uses: a, b` line makes the queries in `a.sql` and `b.sql`
available to it as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for line in re.findall(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE):
        for dep in line.split(", "):
            dependencies += [*_resolve_dependencies(dep), dep]
    return list(dict.fromkeys(dependencies))


def has_sql(name: str) -> bool:
    """Return whether the job has a reference query. Estimates and models have no SQL equivalent."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Build a self-contained DuckDB query that reproduces the named job's result."""
    statements = _load_statements()
    ctes = [f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)]
    if not ctes:
        return statements[name]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statements[name]})"

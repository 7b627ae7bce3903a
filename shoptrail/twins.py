"""Reference SQL: plain DuckDB queries that define the jobs' expected output for tests.

A job's reference query is the ``.sql`` file next to it with the same name. A ``-- uses: a, b`` line declares
other ``.sql`` files that the query reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def has_reference_sql(name: str) -> bool:
    return name in _load_statements()


def build_reference_sql(name: str) -> str:
    """Build the job's reference query as a single statement over views named after the input tables."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
        if ctes
        else statements[name]
    )

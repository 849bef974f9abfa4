"""Reference DuckDB queries that define each job's output independently of the Spark code.

Each ``.sql`` file in this package is a single SELECT, named after its result. It can reference the
input tables and other ``.sql`` files by name. A ``-- Reads: <name> as <other>`` directive
substitutes ``name`` for ``other`` in the query and its dependencies, and is scoped to that file.

The tests compare each job's output with its reference query.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SOURCE_ALIAS_PATTERN = re.compile(r"^-- Reads: (\w+) as (\w+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the job or intermediate result ``name``."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query for ``name`` that runs against views of the input tables."""
    overrides = {
        alias: f"SELECT * FROM {source}"
        for source, alias in _SOURCE_ALIAS_PATTERN.findall(_load_sql_files()[name])
    }
    ctes = _steps(name, _load_sql_files() | overrides)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def _steps(name: str, queries: Mapping[str, str]) -> dict[str, str]:
    dependencies = {}
    for source in _TABLE_REFERENCE_PATTERN.findall(queries[name]):
        if source in queries and _SOURCE_ALIAS_PATTERN.search(queries[source]):
            dependencies[source] = build_statement(source)
        elif source in queries and source not in dependencies:
            dependencies |= _steps(source, queries)
    return dependencies | {name: queries[name]}

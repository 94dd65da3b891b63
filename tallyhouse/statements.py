"""DuckDB reference queries for the jobs that produce exact results.

The ``.sql`` files next to the jobs define the expected results as simply as possible, ignoring
scalability, and the tests compare job output against them. A file may select from the input tables
and from other files by name. The DuckDB session time zone must be UTC.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _files()


def build_statement(name: str) -> str:
    """Build a self-contained query from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _files()[name])
    dependencies = (
        dep
        for source in sources
        if has_statement(source)
        for dep in _resolve_dependencies(source)
    )
    return list(dict.fromkeys([*dependencies, name]))

"""Load the `.sql` files stored next to the jobs: independent reference implementations in DuckDB SQL.

A file can declare dependencies with a '-- uses: a, b' line and then query their results by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(__file__).resolve().parents[1].rglob("*.sql")
    }


def list_statement_names() -> list[str]:
    return sorted(_find_sql_files())


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the names of a statement and its transitive dependencies in topological order."""
    header = re.search(r"^-- uses: (.+)$", _text(name), re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                dep
                for direct_dep in direct_deps
                for dep in _resolve_dependencies(direct_dep)
            ]
            + [name]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_text(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

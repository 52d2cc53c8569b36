"""DuckDB reference queries for the relational jobs.

The queries read the input tables by name and share no logic with the Spark code. Tests compare
the results of the two. Each file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_query(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Map each transitive dependency of ``sql`` to its SQL text, in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            source = _read_sql_file(name)
            dependencies |= {**_resolve_dependencies(source), name: source}
    return dependencies

"""Reference implementations of the queries in DuckDB SQL over the standard tables.

The statements favour readability over speed and are only used to verify the Spark jobs on small
data. Each file contains one SELECT and may reference other files by name as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of a SQL file in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql(name))
    direct_deps = [
        table for table in tables if (files(__name__) / f"{table}.sql").is_file()
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*_resolve_dependencies(table), table]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named SQL file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

"""Reference implementations of the queries, in plain DuckDB SQL over the raw tables.

Each statement is in the ``sql`` directory next to the query's code. It is written for clarity rather than
scale, and the tests compare the query's results against it. A statement may select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def spec_names() -> list[str]:
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    direct_deps = [table for table in referenced_tables if table in _load_statements()]
    return list(
        dict.fromkeys(
            spec for dep in direct_deps for spec in (*_resolve_dependencies(dep), dep)
        )
    )


def sql_spec(name: str) -> str:
    """Return statement ``name`` as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{spec} AS (\n{_load_statements()[spec]}\n)"
        for spec in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

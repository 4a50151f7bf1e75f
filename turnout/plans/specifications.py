"""Reference implementations of the jobs in plain SQL for DuckDB.

Each file in ``sql/`` holds one query, named for what it computes. The queries favour clarity over
performance, and the tests compare each one with the job of the same name. A query can reference
other files as tables by declaring them as dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_relation_names() -> set[str]:
    """Return the names of all relations that have a SQL file."""
    return {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}


def build_query(relation_name: str) -> str:
    """Build a relation's query with its dependencies as CTEs, reading the input tables by name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(relation_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {relation_name}"


def _load_with_dependencies(relation_name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{relation_name}.sql").read_text(encoding="utf-8")
    dependency_queries = {}
    for uses_line in _USES_PATTERN.findall(sql):
        for dependency in uses_line.split(", "):
            dependency_queries |= _load_with_dependencies(dependency)
    return dependency_queries | {relation_name: sql}

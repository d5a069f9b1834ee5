"""DuckDB reference SQL that defines the expected query results for tests.

Statements reference input tables by name. A statement can also reference another statement's
result by that statement's file stem.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def read_statements(directory: Path = Path(__file__).parent) -> dict[str, str]:
    """Read every ``.sql`` file under a directory, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(directory.rglob("*.sql"))
    }


def rewrite_for_polls(statements: Mapping[str, str]) -> dict[str, str]:
    """Return the statements with ``bulletin_pages`` redirected to ``polled_pages``."""
    return {**statements, "bulletin_pages": "SELECT * FROM polled_pages"}


def resolve_dependencies(name: str, statements: Mapping[str, str]) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = []
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[name]):
        if table in statements:
            dependencies += [*resolve_dependencies(table, statements), table]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(name: str, statements: Mapping[str, str]) -> str:
    """Inline a statement's dependencies as CTEs so that it needs only the input tables."""
    cte_names = [*resolve_dependencies(name, statements), name]
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements[cte]})" for cte in cte_names
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"

"""Reference DuckDB statements that the queries are tested against.

Each ``.sql`` file contains one SELECT. A ``-- uses: a, b`` line declares ``a.sql`` and ``b.sql``
as dependencies, which are included as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _collect_statements(name: str, statements: dict[str, str]) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_statements(dependency, statements)
    statements.setdefault(name, sql)
    return statements


def has_statement(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a single statement over the input tables from ``<name>.sql`` and its dependencies."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_statements(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

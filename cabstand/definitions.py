"""Reference definitions of the reports in DuckDB SQL.

Each package's ``sql`` directory has one file per report with an exactly specified result. The
queries favor readability over scalability, and the tests validate the Spark jobs against them.
Shared views are defined in ``sources/sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_REPORT_PACKAGES = ("plans", "ml", "streaming")

# In dependency order: each view may reference earlier ones.
_SHARED_VIEWS = ("text_records", "typed_records", "records", "scored_records")


def names() -> list[str]:
    """Return the sorted names of the reports that have a reference query."""
    return sorted(_load_sql_statements(*_REPORT_PACKAGES))


def sql(name: str) -> str:
    """Return a report's self-contained query over views named after the stored tables."""
    return prepend_shared_views(_load_sql_statements(*_REPORT_PACKAGES)[name])


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared views that ``statement`` depends on as CTEs."""
    view_definitions = _load_sql_statements("sources")
    ctes: list[str] = []
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {view}\b", "\n".join([statement, *ctes])):
            ctes.insert(0, f"{view} AS (\n{view_definitions[view]})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _load_sql_statements(*packages: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in (files("cabstand") / package / "sql").iterdir()
        if file.name.endswith(".sql")
    }

"""Equivalent DuckDB SQL for each job, written against views named after the input tables.

The queries live in a `sql` directory next to the jobs. They document the expected results, and
the tests validate the Spark jobs against them. `{{name}}` inlines another query as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIRS = [files("foldspar") / package / "sql" for package in ("plans", "streaming")]


def load_equivalent_sql(name: str) -> str | None:
    """Load the query called `name`, or return None if the job has no SQL equivalent."""
    for sql_dir in _SQL_DIRS:
        if (sql_file := sql_dir / f"{name}.sql").is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"({load_equivalent_sql(match[1])})",
                template,
            )
    return None

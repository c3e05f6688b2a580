"""Helpers for naming columns and building wide projections as SQL strings.

A feature table has hundreds of generated columns. One SQL string per column takes a single JVM
call, whereas the equivalent `Column` expression tree takes dozens.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable

_PUNCTUATION = str.maketrans({"(": "_", ".": "_", ")": None})


def quote(name: str) -> str:
    """Quote `name` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Render `value` as an SQL literal. Strings are escaped to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if re.fullmatch(r"[\w +-]*", value):
            return f"'{value}'"
        return f"string(X'{value.encode().hex()}')"
    return f"double('{value}')" if isinstance(value, float) else f"({value})"


def double_array_sql(columns: Iterable[str]) -> str:
    """Build SQL that combines the given numeric columns into an array of doubles."""
    return "array(" + ", ".join(f"double({quote(column)})" for column in columns) + ")"


def clean_name(name: str, join_digits: bool = False) -> str:
    """Turn `MEAN(rides.speed)` into `mean_rides_speed`, and optionally `a_1_2` into `a_12`."""
    cleaned = name.lower().translate(_PUNCTUATION)
    return re.sub(r"(\d)_(?=\d)", r"\1", cleaned) if join_digits else cleaned


def column_label(value: object) -> str:
    """Slugify a value for a column name, adding a checksum if it changes to avoid collisions."""
    text = str(value)
    slug = re.sub(r"[^a-z0-9_]+", "_", text.lower())
    return (
        text if slug == value else f"{slug[:40]}_{zlib.crc32(repr(value).encode()):08x}"
    )


def require_unique(names: Iterable[str]) -> None:
    """Raise ValueError on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Column names collide: {sorted(duplicates)}")

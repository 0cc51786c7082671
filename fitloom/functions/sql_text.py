"""Format identifiers and literals as SQL text.

Wide expressions are built as text because Spark parses one string far faster than it assembles
hundreds of `Column` objects, each of which takes several calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_sql(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for a constant array of strings, which may be empty."""
    return f"CAST(array({', '.join(map(string_sql, values))}) AS array<string>)"


def double_array_sql(values: Iterable[float]) -> str:
    """Return SQL for a constant array of doubles with no loss of precision. Requires at least one value."""
    return f"CAST(split('{' '.join(repr(float(value)) for value in values)}', ' ') AS array<double>)"

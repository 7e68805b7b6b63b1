"""Helpers for building expressions as SQL strings.

Each ``Column`` operation makes about a dozen calls from Python to the JVM, so an expression with hundreds of
terms takes seconds to build. A SQL string needs only one call. Long expressions, and those repeated for every
column of a table, are therefore built as strings and annotated with the ``Sql`` type alias.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

Sql = str


def quoted(name: str) -> Sql:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> Sql:
    """Build a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def literal(value: str | float | date) -> Sql:
    """Build a SQL literal. Dollar signs are also escaped so Spark does not substitute variables like ``${env:HOME}``."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    return f"double('{value}')" if isinstance(value, float) else str(value)


def array_literal(values: Iterable[str]) -> Sql:
    """Build a SQL array of literals."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: Sql, choices: Iterable[str | int | date]) -> Sql:
    """Build an ``IN`` predicate over literals, in a form that supports Parquet predicate pushdown."""
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def all_not_null(columns: Iterable[str]) -> Sql:
    """Check that all columns are non-null. Unlike ``dropna``, this lets Spark push each predicate down to its table."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)

"""Load the reference SQL used to validate query results with DuckDB."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def _expand_subqueries(sql: str) -> str:
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: _expand_subqueries(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text()
        ),
        sql,
    )


def load_query_sql(query: Callable) -> str | None:
    """Load a query's reference SQL from the ``sql`` directory next to its module.

    Each ``{{name}}`` placeholder expands to the shared subquery of that name in this package's ``sql``
    directory. Returns None if there is no file, as for queries whose result cannot be expressed in SQL.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_subqueries(path.read_text()) if path.exists() else None

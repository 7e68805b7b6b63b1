"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlens import plans


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        not name.startswith("_")
        and takes_source
        and signature.return_annotation == DataFrame.__name__
    )


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions under this package that take ``spark`` and ``source`` and return a DataFrame."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        queries |= {
            name: function for name, function in functions if _is_query(name, function)
        }
    return dict(sorted(queries.items()))

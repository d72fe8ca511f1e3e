"""Look up predefined queries and their reference SQL by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every topic's ``queries`` module, keyed by name."""
    topics = sorted(path.parent.name for path in _PLANS_DIR.glob("*/queries.py"))
    modules = [
        importlib.import_module(f"{__package__}.{topic}.queries") for topic in topics
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PLANS_DIR.glob("*/*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a reference ``.sql`` file."""
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build a single DuckDB statement from a ``.sql`` file, inlining its ``-- uses:`` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )

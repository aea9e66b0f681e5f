"""Reference DuckDB SQL for the queries, not optimized for scale.

Each query's SQL is stored as ``sql/<name>.sql`` in its package, and the tests compare the results.
A statement reads the raw tables as views, may use the shared CTEs derived from them, and may
include another statement as ``{{package/name}}``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(query: Callable) -> bool:
    return _get_sql_file(query).is_file()


def duckdb_sql(query: Callable) -> str:
    """Build a self-contained SQL statement that returns the same rows as the query."""
    common_tables = _file("sources", "common_tables").read_text("utf-8")
    return f"{common_tables}SELECT * FROM (\n{_expand_includes(_get_sql_file(query))})"


def _expand_includes(sql_file: Traversable) -> str:
    def render_include(match: re.Match) -> str:
        return f"(\n{_expand_includes(_file(*match.groups()))})"

    return re.sub(r"\{\{(\w+)/(\w+)\}\}", render_include, sql_file.read_text("utf-8"))


def _get_sql_file(query: Callable) -> Traversable:
    return _file(query.__module__.split(".")[1], query.__name__)


def _file(package: str, name: str) -> Traversable:
    return files("spokeline") / package / "sql" / f"{name}.sql"

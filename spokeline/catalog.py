"""Catalog of built-in queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "reports",
    "sources",
    "plans",
    "quality",
    "analytics",
    "geo",
    "network",
    "models",
    "streaming",
)


def discover_queries(package: str) -> dict[str, Query]:
    module = import_module(f"spokeline.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a session and a data folder."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }

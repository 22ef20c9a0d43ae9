"""Lookup of queries by name and of the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sources",
    "quality",
    "warehouse",
    "plans",
    "review",
    "analytics",
    "monitoring",
    "network",
    "models",
    "streaming",
)


def queries(*areas: str) -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module by name (default: all areas)."""
    modules = (import_module(f"riskmart.{area}.queries") for area in areas or AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load the reference DuckDB SQL over the exported tables, or return None if there is none.

    Reads ``<area>/sql/<name>.sql`` and expands each ``{other}`` placeholder to the named statement.
    """
    for area in AREAS:
        sql_file = resources.files(f"riskmart.{area}") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{([a-z_]+)\}", _included, sql_file.read_text(encoding="utf-8")
            )
    return None


def _included(placeholder: re.Match[str]) -> str:
    return "\n" + indent(load_reference_sql(placeholder[1]), "    ")

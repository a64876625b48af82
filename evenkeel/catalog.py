"""Look up the library's queries and jobs by name, and load a query's equivalent SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.report import Report

Query = Callable[[SparkSession, str], DataFrame]

_SUBJECTS = ("exams", "laptops", "metrics", "movies", "text", "encounters", "synthetic")
_JOB_PACKAGES = [
    *(f"evenkeel.plans.{subject}" for subject in _SUBJECTS),
    "evenkeel.streaming",
]
_QUERY_PACKAGES = [*_JOB_PACKAGES, "evenkeel.plans.diagnostics"]


def queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and a table directory."""
    return get_public_functions([f"{package}.queries" for package in _QUERY_PACKAGES])


def jobs() -> dict[str, Callable[..., Report]]:
    """Return all file-based jobs by name."""
    return get_public_functions([f"{package}.jobs" for package in _JOB_PACKAGES])


def duckdb_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if there is none.

    The SQL is read from ``sql/<query name>.sql`` next to the query's module and expects the tables
    to be registered as views. A ``{{name}}`` placeholder includes the library's ``name.sql``.
    """
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (include_path,) = Path(__file__).parent.rglob(f"sql/{match[1]}.sql")
        return _expand_sql_includes(include_path)

    return re.sub(r"\{\{(\w+)\}\}", resolve_include, path.read_text(encoding="utf-8"))


def get_public_functions(module_names: list[str]) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in map(importlib.import_module, module_names)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

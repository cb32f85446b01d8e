"""Discovery of the predefined queries and their DuckDB statements by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from barmill import plans

QUERY_PACKAGES = tuple(
    module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
)

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        import_module(f"barmill.plans.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_duckdb_statements() -> dict[str, str]:
    """Load all `.sql` files, keyed by name, expanding each `{{name}}` include as a subquery."""
    templates = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in QUERY_PACKAGES
        for entry in files(f"barmill.plans.{package}").iterdir()
        if entry.name.endswith(".sql")
    }

    def expand_includes(name: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{expand_includes(match[1])})", templates[name]
        )

    return {name: expand_includes(name) for name in templates}

"""Predefined plans: entry points that run each job and report on a directory of operational tables.

A plan takes ``(spark, data_dir)``, plus any optional parameters, and returns a DataFrame. Plans that
write output default to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory contains independent DuckDB reference queries that the tests compare results against.
"""

import importlib
import inspect
import pkgutil
import textwrap
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Discover all plan functions in this package and return them keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the reference query for each plan that has an exact SQL equivalent, keyed by plan name.

    Queries read views named after the tables. A ``$name`` placeholder expands to another plan's query.
    """
    files = sorted(
        (resources.files(__name__) / "sql").iterdir(), key=lambda file: file.name
    )
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    subqueries = {
        name: "\n" + textwrap.indent(statement, "    ")
        for name, statement in statements.items()
    }
    return {
        name: Template(statement).safe_substitute(subqueries)
        for name, statement in statements.items()
    }

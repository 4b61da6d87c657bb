"""Catalog of built-in sales queries and their reference SQL.

A function ``run_<name>(spark, data_dir)`` is discovered as the query ``<name>``. A ``<name>.sql`` file in the same
directory holds a simple reference implementation in DuckDB SQL, which the tests compare the query against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import sellthrough

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PREFIX = "run_"
_QUERY_PACKAGES = (
    "customers",
    "distributors",
    "models",
    "plans",
    "quality",
    "reports",
    "sellers",
    "sketches",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module discovery order."""
    packages = (
        importlib.import_module(f"{sellthrough.__name__}.{name}")
        for name in _QUERY_PACKAGES
    )
    module_infos = (
        info
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return {
        name.removeprefix(_QUERY_PREFIX): function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in vars(module).items()
        if name.startswith(_QUERY_PREFIX)
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's full reference SQL over the input tables, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(query)).with_name(
        f"{query.__name__.removeprefix(_QUERY_PREFIX)}.sql"
    )
    return (
        with_clean_input_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )


def with_clean_input_ctes(select_sql: str) -> str:
    """Prepend the CTEs that define the cleaned inputs to a SELECT statement."""
    input_ctes = (resources.files(sellthrough) / "clean_inputs.sql").read_text(
        encoding="utf-8"
    )
    return f"{input_ctes}SELECT * FROM (\n{select_sql})"

"""Discover the built-in queries and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from difflib import get_close_matches
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from termwarp import queries
from termwarp.sources.files import require_path_absent

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return this package's public functions that require only ``(spark, data_dir)``, by name."""
    registry = {}
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_public_definition and _get_required_parameters(function) == [
                "spark",
                "data_dir",
            ]:
                registry[name] = function
    return registry


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def describe_queries() -> str:
    """List each query's name with the first line of its docstring."""
    return "\n".join(
        f"  {name}\n      {inspect.getdoc(query).splitlines()[0]}"
        for name, query in sorted(find_queries().items())
    )


def run_query(
    spark: SparkSession, name: str, tables_path: str, output_path: str
) -> None:
    """Run a built-in query on the tables in ``tables_path`` and write the result as Parquet."""
    registry = find_queries()
    if name not in registry:
        raise ValueError(
            f"no query {name!r}; similar names: {get_close_matches(name, registry)}"
        )
    require_path_absent(spark, output_path)
    registry[name](spark, tables_path).write.parquet(output_path)

"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stemwood.queries import (
    catalog,
    catalog_steps,
    formulas,
    models,
    sheet_steps,
    staging,
    streams,
    taxa,
    value_steps,
    volumes,
    workbooks,
)

_MODULES = (*(sheet_steps, value_steps, catalog_steps),)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

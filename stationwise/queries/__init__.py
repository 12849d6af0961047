"""Predefined queries over a folder of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame, using the dates in `season`. Queries
that write tables use a new scratch folder. For other dates, thresholds or output folders, call
the underlying operators and jobs directly.

Queries that can be expressed in DuckDB SQL have a matching `<QUERY_NAME>_SQL` constant in the same
module. The tests check that both produce the same result.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationwise.queries import (
    cadence,
    catalog,
    coverage,
    documents,
    duplicates,
    estimates,
    files,
    loading,
    outliers,
    profiling,
    quality,
    rollups,
    store,
    streams,
    validation,
)

_QUERY_MODULES = (
    files,
    loading,
    validation,
    store,
    documents,
    catalog,
    profiling,
    coverage,
    cadence,
    duplicates,
    outliers,
    quality,
    rollups,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL by query name, omitting queries that have none."""
    sql_by_name = {
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in all_queries().items()
    }
    return {name: sql for name, sql in sql_by_name.items() if sql}

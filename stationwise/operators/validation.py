"""Constraint checks for the data model that return the violating rows.

Parquet does not enforce constraints, so these checks report rows that a database would reject.
With `strict=True`, a check raises `ValidationError` instead of returning violations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from stationwise.model import Model
from stationwise.operators.duplicates import find_duplicate_keys
from stationwise.plans.joins import attach
from stationwise.schemas import SERIES_TIME_KEY, FOREIGN_KEYS

# Name and columns of each table's unique key. A table's first column is its primary key, "id".
UNIQUE_KEYS = {
    "departments": ("name", ("department_name",)),
    "zones": ("name", ("zone_name",)),
    "municipalities": ("name_department", ("municipality_name", "department_id")),
    "stations": ("coordinates", ("latitude", "longitude")),
    "sensors": ("name", ("sensor_name",)),
    "observations": ("series_time", SERIES_TIME_KEY),
}

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "department_name": 100,
    "zone_name": 100,
    "municipality_name": 100,
    "station_name": 100,
    "sensor_name": 100,
    "station_id": 10,
    "sensor_id": 4,
    "unit": 4,
}


class ValidationError(ValueError):
    """Raised when a strict check finds a constraint violation."""


def enforce_constraints(violations: DataFrame, strict: bool) -> DataFrame:
    """Return `violations`; when `strict`, raise with a few examples if there are any."""
    if strict and (examples := violations.take(3)):
        raise ValidationError(
            f"Rules are broken, such as {[row.asDict() for row in examples]}"
        )
    return violations


def _combine_checks(checks: Iterable[DataFrame], strict: bool) -> DataFrame:
    return enforce_constraints(reduce(DataFrame.union, checks), strict)


def _row_id(df: DataFrame) -> Column:
    return col(df.columns[0]).cast("string").alias("row_id")


def check_unique_keys(
    model: Model, strict: bool = False, ids: bool = True
) -> DataFrame:
    """Return rows with a duplicate primary or unique key, along with the row count for that key.

    Rows with the same id cannot be distinguished by it, so each duplicate id is reported once. Set
    `ids=False` to skip the primary key check when ids are unique by construction.
    """

    def format_violations(
        duplicates: DataFrame, table: str, key_name: str
    ) -> DataFrame:
        label_cols = (lit(table).alias("table_name"), lit(key_name).alias("key_name"))
        return duplicates.select(*label_cols, _row_id(model.table(table)), "copies")

    def find_primary_key_violations(table: str, df: DataFrame) -> DataFrame:
        return format_violations(find_duplicate_keys(df, df.columns[0]), table, "id")

    def find_unique_key_violations(table: str, df: DataFrame) -> DataFrame:
        key_name, key_cols = UNIQUE_KEYS[table]
        duplicates = attach(
            df.select(df.columns[0], *key_cols),
            find_duplicate_keys(df, *key_cols),
            key_cols,
        )
        return format_violations(duplicates, table, key_name)

    tables = model.tables().items()
    checks = (
        (find_primary_key_violations, find_unique_key_violations)
        if ids
        else (find_unique_key_violations,)
    )
    return _combine_checks(
        (check(*table) for check in checks for table in tables), strict
    )


def check_foreign_keys(model: Model, strict: bool = False) -> DataFrame:
    """Return foreign key references to missing parents. Violations do not cascade to child rows."""
    checks = []
    for fk in FOREIGN_KEYS:
        child_df = model.table(fk.child)
        parent_df = model.table(fk.parent)
        references = child_df.select(child_df.columns[0], fk.column)
        orphans = attach(references, parent_df.select(fk.column), [fk.column], "anti")
        checks.append(
            orphans.select(
                lit(fk.child).alias("table_name"),
                lit(fk.column).alias("column_name"),
                _row_id(child_df),
                col(fk.column).cast("string").alias("missing_ref"),
            )
        )
    return _combine_checks(checks, strict)


def check_columns(tables: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Return not-null and maximum length violations. Duplicate rows are reported once."""

    def find_column_violations(table: str, df: DataFrame) -> DataFrame:
        checks = {
            f"{name} IS NULL": (name, "not_null", "INT(NULL)") for name in df.columns
        }
        for name in filter(MAX_LENGTHS.__contains__, df.columns):
            too_long = f"length({name}) > {MAX_LENGTHS[name]}"
            checks[too_long] = (name, "max_length", f"length({name})")
        check_structs = ", ".join(
            f"struct({condition}, '{name}', '{rule}', {length})"
            for condition, (name, rule, length) in checks.items()
        )
        check_results = df.filter(" OR ".join(checks)).select(
            _row_id(df),
            expr(
                f"inline(array({check_structs})) AS (broken, column_name, broken_rule, text_length)"
            ),
        )
        return check_results.filter("broken").select(
            lit(table).alias("table_name"),
            "column_name",
            "row_id",
            "broken_rule",
            "text_length",
        )

    violations = reduce(
        DataFrame.union, (find_column_violations(*table) for table in tables.items())
    )
    return enforce_constraints(violations.distinct(), strict)

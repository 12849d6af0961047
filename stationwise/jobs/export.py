"""Export the model as text files for another store to load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from stationwise.model import Model
from stationwise.operators.catalog import with_parent_names
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.plans.together import run_concurrently
from stationwise.sources.outputs import save
from stationwise.sources.text_formats import TEXT_FORMATS, with_gzip

# A table with more rows than this is exported in compressed files.
PLAIN_ROWS = 1_000_000


@scratch_scope()
def export_model(model: Model, folder: str) -> dict[tuple[str, str], DataFrame]:
    """Write all six tables, with parent names, as JSON lines and semicolon-delimited CSV.

    Each is written directly to `<folder>/<format>/<table>`, overwriting the previous export.
    Tables with more than `PLAIN_ROWS` rows are gzipped because every line repeats long names.
    Returns DataFrames read back from the output, keyed by `(format, table)`.
    """
    tables = with_parent_names(model).tables()
    row_counts = run_concurrently(
        model.spark, *(model.table(table).count for table in tables)
    )
    large_tables = [
        table for table, count in zip(tables, row_counts) if count > PLAIN_ROWS
    ]
    # Materialize large tables so the parent name joins run once for both formats.
    tables |= {table: materialize(tables[table]) for table in large_tables}
    write_tasks = {
        (format_name, table): partial(
            save,
            df,
            f"{folder}/{format_name}/{table}",
            with_gzip(file_format) if table in large_tables else file_format,
        )
        for format_name, file_format in TEXT_FORMATS.items()
        for table, df in tables.items()
    }
    return dict(zip(write_tasks, run_concurrently(model.spark, *write_tasks.values())))

"""Command-line interface with one subcommand per job.

A table argument may be a table written by a job or plain Parquet. A model argument is a
stored model or a folder with one `<table>.parquet` per table.
"""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs import audit, comparison, export, imports, load, migration, store
from stationwise.jobs.refresh import StoredRollup
from stationwise.model import Model
from stationwise.operators import catalog, documents, validation
from stationwise.plans.scratch import scratch_scope
from stationwise.queries import all_queries
from stationwise.schemas import ARRIVALS_SCHEMA, SERIES_KEY
from stationwise.session import get_or_create_session
from stationwise.settings import ALL_TIME, DEFAULT_THRESHOLDS, Period, Thresholds
from stationwise.sources import dimension_files, feed_files
from stationwise.sources.database import Database, read_database
from stationwise.sources.outputs import open_output, save
from stationwise.sources.tables import Table
from stationwise.sources.weekly_store import WeeklyStore
from stationwise.streaming.alerts import watch_outliers
from stationwise.streaming.gaps import read_gaps, watch_gaps
from stationwise.streaming.ingest import ingest_feed_lines
from stationwise.streaming.rollups import maintain_rollup

_ROLLUPS = ("daily-series", "monthly-series", "daily-municipality")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        return _list_queries()
    with scratch_scope():
        result = options.run(get_or_create_session(), options)
        if result is not None:
            result.show(options.rows, truncate=40, vertical=len(result.columns) > 15)


def _load_model(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> Model:
    if Table(spark, f"{folder}/observations").exists():
        return load.read_model(spark, folder, period)
    return Model.read(spark, folder).during(period)


def _load_rollup(spark: SparkSession, options: Namespace, path: str) -> StoredRollup:
    if options.kind == "daily-series":
        rollup = StoredRollup.daily_series(spark, path)
    elif options.kind == "monthly-series":
        rollup = StoredRollup.monthly_series(spark, path)
    elif options.model is None:
        raise SystemExit(f"{options.kind} needs --model")
    else:
        model = _load_model(spark, options.model)
        rollup = StoredRollup.daily_municipality(
            model.stations, model.municipalities, path
        )
    window_options = {
        name: vars(options).get(name) for name in ("open_months", "open_days", "margin")
    }
    overrides = {
        name: value for name, value in window_options.items() if value is not None
    }
    rollup.grain = replace(rollup.grain, **overrides)
    return rollup


def _build_period(options: Namespace) -> Period:
    return Period(options.start, options.end, end_inclusive=True)


def _read_arrivals_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.readStream.schema(ARRIVALS_SCHEMA).parquet(options.inbox)


def _build_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(
        **{name: getattr(options, name) for name in asdict(DEFAULT_THRESHOLDS)}
    )


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query on a folder of Parquet tables."""
    result = all_queries()[options.name](spark, options.data)
    return save(result, options.out) if options.out else result


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run SQL on a model's views, such as model_observations and model_station_locations."""
    catalog.register_views(_load_model(spark, options.model))
    return spark.sql(options.statement)


def _show_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the first rows of a table."""
    return open_output(spark, options.table)


def _list_folders(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that make up a stored table, or those it no longer uses."""
    table = Table(spark, options.table)
    for folder in table.unused_folders() if options.unused else table.folders():
        print(folder)


def _import_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the feed's CSV files into <out>/staging."""
    return imports.import_feed(feed_files.read_lines(spark, options.files), options.out)


def _import_dimensions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import dimensions from CSV (e.g. stations.csv) or, with --json, JSON (e.g. zones_2025.json)."""
    if options.json:
        files = dimension_files.read_files(spark, options.files)
        return imports.import_json_arrays(files, options.out)
    lines = dimension_files.read_csv_lines(spark, options.files)
    return imports.import_dimension_csv(lines, options.out)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build a model from the staged feed, overwriting any existing model."""
    return catalog.table_counts(
        load.load_feed(open_output(spark, options.staging), options.model)
    )


def _merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge new records from the staged feed into a stored model."""
    added = load.merge_feed(open_output(spark, options.staging), options.model)
    return added.selectExpr("count(*) AS observations_added")


def _check_constraints(spark: SparkSession, options: Namespace) -> None:
    """Fail if a model violates a unique key, foreign key or column constraint."""
    model = _load_model(spark, options.model)
    validation.check_columns(model.tables(), strict=True)
    validation.check_foreign_keys(model, strict=True)
    validation.check_unique_keys(model, strict=True)


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Audit a model's data quality; both period bounds are inclusive."""
    model = _load_model(spark, options.model, _build_period(options))
    return audit.run_audit(model, options.out, thresholds=_build_thresholds(options))[
        "report"
    ]


def _audit_feed(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the staged feed, store it by week and audit that store."""
    feed = open_output(spark, options.staging)
    return audit.audit_feed(
        feed, options.out, _build_period(options), _build_thresholds(options)
    )


def _compare_models(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show which data from a relational model is missing in the time-series and document models."""
    return comparison.compare_models(
        _load_model(spark, options.model), options.out, options.cutoff
    )


def _extract_jdbc_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy a database table over JDBC, using credentials from JDBC_USER and JDBC_PASSWORD."""
    credentials = {
        name: os.environ.get(f"JDBC_{name.upper()}") for name in ("user", "password")
    }
    database = Database(
        options.url, {name: value for name, value in credentials.items() if value}
    )
    df = read_database(
        spark,
        database,
        table=options.table,
        period=_build_period(options),
        split_by=options.split_by,
    )
    return save(df, options.out)


def _validate_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    """List rule violations in a table of documents, or with --strict fail on any violation."""
    return documents.validate(open_output(spark, options.documents), options.strict)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a model as JSON and CSV, and print the output paths."""
    for file_format, table in export.export_model(
        _load_model(spark, options.model), options.out
    ):
        print(f"{options.out}/{file_format}/{table}")


def _migrate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Migrate imported documents to linked, validated collections."""
    imported = open_output(spark, options.documents)
    return migration.migrate_documents(imported, options.out)["measurements"]


def _build_store(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the weekly store <out>/readings from a model."""
    store.build_store(_load_model(spark, options.model), options.out, options.cutoff)
    return open_output(spark, f"{options.out}/report")


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert a table of incoming readings into a weekly store."""
    arrivals = open_output(spark, options.arrivals)
    store.upsert(WeeklyStore(spark, options.store), arrivals, options.quarantine)


def _trim(spark: SparkSession, options: Namespace) -> None:
    """Delete a weekly store's readings at or after a cutoff."""
    store.trim_from(WeeklyStore(spark, options.store), options.cutoff)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the weekly partitions that have reached the minimum age."""
    num_compacted = store.compact(
        WeeklyStore(spark, options.store), options.as_of, options.age
    )
    print(num_compacted, "weeks compacted")


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Trim, expire and compact a store, and list the folders that can be deleted manually."""
    weekly_store = WeeklyStore(spark, options.store)
    report = store.maintain(
        weekly_store, options.cutoff, options.as_of, options.years, options.age
    )
    print(f"{report.rows_before} rows in {report.bytes_before} bytes before")
    print(f"{report.rows_after} rows in {report.bytes_after} bytes after")
    print(*report.left_to_owner, sep="\n")


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Drop the weekly partitions that are past the retention period."""
    store.expire(WeeklyStore(spark, options.store), options.as_of, options.years)


def _list_store_weeks(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a store's weekly partitions, newest first."""
    return store.inventory(WeeklyStore(spark, options.store)).orderBy(
        "week_start", ascending=False
    )


def _build_or_refresh_rollup(spark: SparkSession, options: Namespace) -> None:
    """Build a rollup from a table of readings, or with --as-of refresh its recent buckets."""
    rollup = _load_rollup(spark, options, options.out)
    readings = open_output(spark, options.readings)
    if options.as_of:
        rollup.refresh(readings, options.as_of)
    else:
        rollup.rebuild(readings)


def _show_latest_rollup_rows(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the latest rows of a stored rollup."""
    sort_keys = (
        ["municipality_id"] if options.kind == "daily-municipality" else SERIES_KEY
    )
    return _load_rollup(spark, options, options.rollup).latest(options.rows, *sort_keys)


def _stream_feed(spark: SparkSession, options: Namespace) -> None:
    """Ingest the feed's CSV files into <out>/readings as they land in the inbox."""
    lines = feed_files.stream_lines(spark, options.inbox)
    ingest_feed_lines(lines, options.out, options.every).awaitTermination()


def _stream_rollup(spark: SparkSession, options: Namespace) -> None:
    """Update <out>/rollup as Parquet files of readings land in the inbox."""
    rollup = _load_rollup(spark, options, f"{options.out}/rollup")
    arrivals = _read_arrivals_stream(spark, options)
    maintain_rollup(arrivals, rollup, options.out, options.every).awaitTermination()


def _stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Check incoming readings against a model's history and append outliers to <out>/alerts."""
    history = _load_model(spark, options.model).observations
    arrivals = _read_arrivals_stream(spark, options)
    thresholds = _build_thresholds(options)
    watch_outliers(
        arrivals, history, options.out, thresholds, options.every
    ).awaitTermination()


def _stream_gaps(spark: SparkSession, options: Namespace) -> DataFrame:
    """Track gaps as Parquet files of readings land in the inbox."""
    arrivals = _read_arrivals_stream(spark, options)
    thresholds = _build_thresholds(options)
    watch_gaps(arrivals, options.out, thresholds, options.every).awaitTermination()
    return read_gaps(spark, options.out)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stationwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, positional: str = "", **flags: dict
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional.split():
            choices = {"kind": _ROLLUPS, "name": all_queries()}.get(argument)
            subparser.add_argument(argument, choices=choices, metavar=argument)
        for flag, settings in flags.items():
            subparser.add_argument("--" + flag.replace("_", "-"), **settings)
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to print"
        )

    time_arg = {
        "type": datetime.fromisoformat,
        "help": "wall-clock time, such as 2025-11-01T12:00",
    }
    required_time_arg = {**time_arg, "required": True}
    trigger_arg = {"help": 'keep running with a batch this often, such as "1 hour"'}
    model_arg = {"help": "the model that places the stations, for daily-municipality"}
    years_arg = {
        "type": int,
        "default": 3,
        "help": "how long weeks are kept; default: 3",
    }
    age_arg = {
        "type": lambda days: timedelta(days=float(days)),
        "default": "7",
        "help": "days after its end at which a week is compacted; default: 7",
    }
    window_args = {
        "open_months": {"type": int, "help": "months for which buckets stay open"},
        "open_days": {"type": int, "help": "further days for which buckets stay open"},
    }
    margin_arg = {
        "type": lambda hours: timedelta(hours=float(hours)),
        "help": "hours before --as-of at which a refresh ends",
    }
    threshold_args = {
        name: {"default": default, "help": "default: %(default)s"}
        | (
            {"action": BooleanOptionalAction}
            if isinstance(default, bool)
            else {"type": float}
        )
        for name, default in asdict(DEFAULT_THRESHOLDS).items()
    }

    add_command("queries", _list_queries)
    add_command(
        "query",
        _run_query,
        "name data",
        out={"help": "store the result as a table here"},
    )
    add_command("sql", _run_sql, "model statement")
    add_command("show", _show_table, "table")
    add_command("folders", _list_folders, "table", unused={"action": "store_true"})
    add_command("import-feed", _import_feed, "files out")
    add_command(
        "import-dimensions",
        _import_dimensions,
        "files out",
        json={"action": "store_true"},
    )
    add_command("load", _load, "staging model")
    add_command("merge", _merge, "staging model")
    add_command("check", _check_constraints, "model")
    add_command(
        "audit", _audit, "model out", start=time_arg, end=time_arg, **threshold_args
    )
    add_command(
        "audit-feed",
        _audit_feed,
        "staging out",
        start=time_arg,
        end=time_arg,
        **threshold_args,
    )
    add_command(
        "compare-models", _compare_models, "model out", cutoff=required_time_arg
    )
    add_command(
        "extract",
        _extract_jdbc_table,
        "url table out",
        start=time_arg,
        end=time_arg,
        split_by={},
    )
    add_command(
        "validate-documents",
        _validate_documents,
        "documents",
        strict={"action": "store_true"},
    )
    add_command("export", _export, "model out")
    add_command("migrate", _migrate, "documents out")
    add_command("build-store", _build_store, "model out", cutoff=required_time_arg)
    add_command("upsert", _upsert, "store arrivals quarantine")
    add_command("trim", _trim, "store", cutoff=required_time_arg)
    add_command("compact", _compact, "store", as_of=required_time_arg, age=age_arg)
    add_command("expire", _expire, "store", as_of=required_time_arg, years=years_arg)
    date_args = {"cutoff": required_time_arg, "as_of": required_time_arg}
    add_command(
        "maintain", _maintain, "store", **date_args, years=years_arg, age=age_arg
    )
    add_command("inventory", _list_store_weeks, "store")
    refresh_args = {"as_of": time_arg, "margin": margin_arg, **window_args}
    add_command(
        "rollup",
        _build_or_refresh_rollup,
        "kind readings out",
        model=model_arg,
        **refresh_args,
    )
    add_command("latest", _show_latest_rollup_rows, "kind rollup", model=model_arg)
    add_command("stream-feed", _stream_feed, "inbox out", every=trigger_arg)
    add_command(
        "stream-rollup",
        _stream_rollup,
        "kind inbox out",
        model=model_arg,
        every=trigger_arg,
        **window_args,
    )
    add_command(
        "stream-alerts",
        _stream_alerts,
        "inbox model out",
        every=trigger_arg,
        **threshold_args,
    )
    add_command(
        "stream-gaps", _stream_gaps, "inbox out", every=trigger_arg, **threshold_args
    )
    return parser

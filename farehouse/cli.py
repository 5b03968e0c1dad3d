"""Load, build, check and query a trip warehouse.

Exits with 0 on success, 1 if a check failed, a file was rejected or input is missing, and 2 if the
arguments are invalid.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.errors import FarehouseError, FileRefused, RulesChanged
from farehouse.functions.months import validate_month
from farehouse.learning import queries as learning_queries
from farehouse.operators.dimensions import DEFAULT_CALENDAR
from farehouse.operators.staging import DEFAULT_RULES
from farehouse.plans.build import build, count_model_rows, find_reloaded_months
from farehouse.plans.history import trips_as_of, update_history
from farehouse.plans.ingest import DATASETS, ingest
from farehouse.plans.refresh import drop_month, refresh_month
from farehouse.plans.upkeep import TARGET_FILE_BYTES, compact
from farehouse.plans.verify import raise_for_failures, require_checks
from farehouse.plans.warehouse import LAYOUTS, OPTIONAL_TABLES, Warehouse
from farehouse.reports import dashboard
from farehouse.reports import queries as report_queries
from farehouse.reports.quality import fact_drift
from farehouse.runtime import get_session
from farehouse.schemas import RAW_SCHEMAS
from farehouse.sources.landing import LandingTables, open_landing
from farehouse.streaming.runner import StreamRun, read_stream
from farehouse.streaming.trip_files import FILE_ROW_SCHEMA, start_trip_file_stream
from farehouse.streaming.trips import (
    follow_data_quality,
    follow_fact,
    follow_hourly_demand,
)
from farehouse.streaming.weather import follow_weather

Arguments = argparse.Namespace

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (report_queries, learning_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Streaming target table -> (raw source table, function that starts the stream).
STREAMS = {
    "fact_trips": ("yellow_trips", follow_fact),
    "hourly_borough_demand": ("yellow_trips", follow_hourly_demand),
    "mart_data_quality": ("yellow_trips", follow_data_quality),
    "dim_weather": ("weather_hourly", follow_weather),
}

_RECLAIM_INTERVAL_SECONDS = 600


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        args.run(spark or get_session(), args)
    except FarehouseError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run the monthly pipeline: load a month's latest files, update the models and run checks."""
    report = refresh_month(
        Warehouse(spark, args.warehouse),
        open_landing(spark, args.landing),
        schedule_date=args.date,
        month=args.month,
        dataset=args.dataset,
        full_refresh=args.full_refresh,
        check_history=not args.skip_history,
    )
    raise_for_failures(report.failed_checks)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load landed files into the raw tables."""
    landing = open_landing(spark, args.landing)
    results = ingest(
        Warehouse(spark, args.warehouse), landing, args.month, args.dataset
    )
    rejected_count = sum(not result.accepted for result in results)
    if rejected_count:
        raise FileRefused(
            f"{rejected_count} of {len(results)} files were refused; the rest are loaded."
        )
    print(f"{len(results)} files loaded.")


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import raw tables stored as plain Parquet."""
    Warehouse(spark, args.warehouse).import_raw(args.folder)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Update the fact table and rebuild the dimensions and marts."""
    warehouse = Warehouse(spark, args.warehouse, fact_by_day=args.fact_by_day)
    build(warehouse, args.full_refresh)
    count_model_rows(warehouse).show(truncate=False)


def _rules(spark: SparkSession, args: Arguments) -> None:
    """Show the validity rules and the calendar, or change them and rebuild every model."""
    warehouse, overrides = Warehouse(spark, args.warehouse), vars(args)
    current_configs = (warehouse.rules, warehouse.calendar)
    rules, calendar = (
        replace(
            config,
            **{name: overrides[name] for name in asdict(config) if name in overrides},
        )
        for config in current_configs
    )
    if (rules, calendar) != current_configs:
        build(
            Warehouse(spark, args.warehouse, rules=rules, calendar=calendar),
            full_refresh=True,
        )
    for name, value in (asdict(rules) | asdict(calendar)).items():
        print(f"{name}: {value}")


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Initialize the trip history, or add a snapshot for each load since the last snapshot."""
    print(
        f"The history reaches snapshot {update_history(Warehouse(spark, args.warehouse))}."
    )


def _as_of(spark: SparkSession, args: Arguments) -> None:
    """Show the trips as of a given snapshot."""
    _write_or_show(trips_as_of(Warehouse(spark, args.warehouse), args.snapshot), args)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files in each partition of a table."""
    partitions = compact(
        Warehouse(spark, args.warehouse).table(args.table), args.target_mib << 20
    )
    print(f"{len(partitions)} partitions compacted.")


def _check(spark: SparkSession, args: Arguments) -> None:
    """Run all data quality checks."""
    require_checks(Warehouse(spark, args.warehouse), args.since)
    print("All checks passed.")


def _drift(spark: SparkSession, args: Arguments) -> None:
    """Show which months of the stored fact table have drifted from the raw trips."""
    warehouse = Warehouse(spark, args.warehouse)
    stored_df = warehouse["fact_trips"]
    expected_df = warehouse.derive("fact_trips")
    drift_df = fact_drift(
        stored_df, expected_df, suspects=find_reloaded_months(warehouse)
    )
    _write_or_show(drift_df.orderBy(F.desc("needs_refresh"), "source_month"), args)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Materialize or refresh optional tables."""
    Warehouse(spark, args.warehouse).refresh(*set(args.tables))


def _retire(spark: SparkSession, args: Arguments) -> None:
    """Drop one month from the raw trips table."""
    drop_month(Warehouse(spark, args.warehouse), args.month)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List superseded or dropped data folders for a retention job to delete."""
    warehouse = Warehouse(spark, args.warehouse)
    grace_period = args.grace_hours
    if warehouse.is_changing():
        raise RulesChanged(
            "Readers need older versions until the change of rules is finished."
        )
    for table in map(warehouse.table, LAYOUTS):
        for folder in (
            table.unused_folders()
            if grace_period is None
            else table.superseded_folders(grace_period)
        ):
            print(folder)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table from a stream of raw Parquet files."""
    raw_table, start_stream = STREAMS[args.table]
    stream_df = read_stream(
        spark, args.source, RAW_SCHEMAS[raw_table], args.files_per_batch
    )
    has_fact = Warehouse(spark, args.warehouse).stores("fact_trips")
    warehouse = Warehouse(spark, args.warehouse, fact_by_day=not has_fact)
    config = StreamRun(f"{args.warehouse}/streams/{args.table}", args.every)
    _await_termination(
        start_stream(stream_df, warehouse, config), warehouse, args.reclaim_after_hours
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Stream trip file rows into the raw trips table, keeping each month's latest delivery."""
    stream_df = read_stream(
        spark, f"{args.landing}/trip_file_rows.parquet", FILE_ROW_SCHEMA
    )
    list_files = partial(LandingTables(spark, args.landing).listing, "trips")
    config = StreamRun(f"{args.warehouse}/streams/yellow_trips", args.every)
    warehouse = Warehouse(spark, args.warehouse)
    _await_termination(
        start_trip_file_stream(stream_df, list_files, warehouse, config),
        warehouse,
        args.reclaim_after_hours,
    )


def _await_termination(
    query: StreamingQuery, warehouse: Warehouse, grace_period: timedelta | None
) -> None:
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_RECLAIM_INTERVAL_SECONDS)
        if grace_period is not None:
            warehouse.reclaim(grace_period)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query over the raw tables, staging models and marts."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.query), args)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show the dashboard panels, or export them as a single long-format table."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.output:
        _write_or_show(dashboard.export_panels(warehouse), args)
        return
    for name in dashboard.PANELS:
        panel_df = dashboard.build_panel(warehouse, name).ordered()
        print(name)
        _write_or_show(panel_df, args)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report or ML model on a warehouse or a folder of raw Parquet tables."""
    report = REPORTS[args.report]
    options = {name: getattr(args, name) for name in _get_report_options(report)}
    _write_or_show(report(spark, args.path, **options), args)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.rows, truncate=False)


def _get_report_options(report: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(report).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def hours(text: str) -> timedelta:
    """Parse a number of hours into a ``timedelta``."""
    return timedelta(hours=float(text))


def optional_limit(text: str) -> float | None:
    """Parse a numeric limit, where ``none`` means no limit."""
    return None if text == "none" else float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.set_defaults(run=handler)
        return subparser

    run_parser = add_command("run", _run)
    ingest_parser = add_command("ingest", _ingest)
    build_parser = add_command("build", _build)
    for subparser in (run_parser, ingest_parser):
        subparser.add_argument("landing", help="the folder in which files land")
        subparser.add_argument("--month", type=validate_month, metavar="YYYY-MM")
        subparser.add_argument("--dataset", choices=["all", *DATASETS], default="all")
    for subparser in (run_parser, build_parser):
        subparser.add_argument(
            "--full-refresh", action="store_true", help="rebuild the whole fact"
        )
    run_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="the schedule date; without --month, the run takes the month two before it",
    )
    run_parser.add_argument(
        "--skip-history", action="store_true", help="don't check earlier months"
    )
    build_parser.add_argument(
        "--fact-by-day", action="store_true", help="store the fact by day"
    )

    add_command("check", _check).add_argument(
        "--since",
        type=validate_month,
        metavar="YYYY-MM",
        help="skip the trips of earlier months",
    )
    add_command("import", _import).add_argument("folder", help="holds <table>.parquet")
    add_command("refresh", _refresh).add_argument(
        "tables", nargs="+", choices=OPTIONAL_TABLES
    )
    add_command("retire", _retire).add_argument(
        "month", type=validate_month, metavar="YYYY-MM"
    )
    add_command("unused", _unused).add_argument(
        "--grace-hours",
        type=hours,
        help="list only what was replaced this long ago; otherwise running writes are listed too",
    )
    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "table", nargs="?", choices=LAYOUTS, default="yellow_trips"
    )
    compact_parser.add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20
    )
    add_command("snapshot", _snapshot)
    _add_output_arguments(add_command("as-of", _as_of)).add_argument(
        "snapshot", type=int
    )

    rules_parser = add_command("rules", _rules)
    arg_types = dict.fromkeys(asdict(DEFAULT_RULES), float) | {
        "max_tip_ratio": optional_limit
    }
    arg_types |= dict.fromkeys(asdict(DEFAULT_CALENDAR), date.fromisoformat)
    for name, arg_type in arg_types.items():
        rules_parser.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, default=argparse.SUPPRESS
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument("source", help="the folder in which raw rows arrive")
    stream_parser.add_argument("--files-per-batch", type=int)
    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "landing", help="holds the tables trip_files and trip_file_rows"
    )
    for subparser in (stream_parser, watch_parser):
        subparser.add_argument(
            "--every", help="such as '10 minutes'; by default, stop once caught up"
        )
        subparser.add_argument(
            "--reclaim-after-hours",
            type=hours,
            help="delete what this run has written and then replaced at least this long ago",
        )

    _add_output_arguments(add_command("drift", _drift))
    _add_output_arguments(add_command("dashboard", _dashboard))
    _add_output_arguments(add_command("sql", _sql)).add_argument("query")
    _add_report_subcommands(
        subparsers.add_parser(
            "report", help=_report.__doc__, description=_report.__doc__
        )
    )
    return parser


def _add_report_subcommands(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_report)
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="name")
    for name, report in sorted(REPORTS.items()):
        subparser = subparsers.add_parser(
            name, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "path", help="a built warehouse, or a folder of raw Parquet tables"
        )
        for option, default in _get_report_options(report).items():
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
        _add_output_arguments(subparser)


def _add_output_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--output", help="a new folder to write all rows to, instead of showing"
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument("--rows", type=int, default=50, help="how many rows to show")
    return parser

"""Run the register's jobs from a shell or a scheduler: ``python -m kinroll <job> ...``."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinroll.model import TABLES
from kinroll.operators.submissions import FormOptions
from kinroll.plans import (
    bulk_load,
    database_sync,
    maintenance,
    merging,
    migration,
    publishing,
    weekly,
)
from kinroll.reports.quality import audit_tables
from kinroll.session import build_session
from kinroll.sources.csv_files import CsvExport, export_csv, export_tables
from kinroll.sources.database import Database
from kinroll.sources.forms import form_exports
from kinroll.sources.layouts import (
    NORMALIZED_FILE_SCHEMAS,
    SCHEMAS,
    STAGED_FILE_SCHEMAS,
)
from kinroll.sources.parquet import table_path
from kinroll.sources.register import (
    create_register_from_parquet,
    create_register,
    read_register_tables,
)
from kinroll.sources.store import Snapshot, Store
from kinroll.sources.workbooks import read_sheet_csvs, workbook_files
from kinroll.streaming.ingest import stream_form_files

_LAYOUTS = {"normalized": NORMALIZED_FILE_SCHEMAS, "staged": STAGED_FILE_SCHEMAS}


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create an empty register, or one that starts from existing Parquet tables."""
    if args.from_parquet:
        create_register_from_parquet(
            spark,
            args.register,
            {table: table_path(args.from_parquet, table.name) for table in TABLES},
        )
    else:
        create_register(spark, args.register)


def _migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn historical service sheets into normalized CSV files."""
    if args.csv:
        sheets = migration.Migration(
            read_sheet_csvs(spark, args.sheets), ["file_name", "record_index"], args.by
        )
        migrated = migration.migrate(sheets, args.folder, args.date)
    else:
        migrated = migration.migrate_workbooks(
            workbook_files(spark, args.sheets), args.folder, args.date, args.by
        )
    _print_paths(migrated.export)
    return migrated.counts


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the register's tables with normalized CSV files."""
    register = Store(spark, args.register)
    return bulk_load.import_files(
        register,
        args.files,
        _LAYOUTS[args.layout],
        _get_run_time(args),
        args.splittable,
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge normalized CSV files into the register, finding or creating each parent, child and visit."""
    return merging.merge_files(
        Store(spark, args.register),
        args.files,
        _LAYOUTS[args.layout],
        _get_run_time(args),
    )


def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Merge the register's duplicate parents, children and visits."""
    merging.merge_duplicates(Store(spark, args.register), _get_run_time(args))


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every form export in a landing folder."""
    register = Store(spark, args.register)
    counters = weekly.load_form_files(
        register,
        form_exports(spark, args.landing),
        _get_run_time(args),
        _build_form_options(args),
    )
    _refresh_dashboard(args, register.current())
    return counters.orderBy("file_name", ascending=False)


def _load_incremental(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the form exports that have landed since the last run."""
    files = form_exports(spark, args.landing, streaming=True)
    register = Store(spark, args.register)
    stream_args = (
        args.interval,
        _build_form_options(args),
        partial(_refresh_dashboard, args),
    )
    stream_form_files(
        files, register, args.checkpoint, partial(_get_run_time, args), *stream_args
    ).awaitTermination()


def _add_parents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find or create a parent, by phone or email, for each request in a Parquet table."""
    requests = spark.read.schema(SCHEMAS["parent_requests"]).parquet(args.requests)
    resolved = maintenance.register_parents(
        Store(spark, args.register), requests, _get_run_time(args)
    )
    return resolved.select("request_id", "parent_id", "outcome")


def _add_children(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find or create a child, by parent, name and age, for each row of a Parquet table."""
    staged_children = spark.read.schema(SCHEMAS["staged_children"]).parquet(args.lines)
    resolved = maintenance.register_children(
        Store(spark, args.register), staged_children, _get_run_time(args)
    )
    return resolved.select("line_id", "child_id", "outcome")


def _record_visits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a visit for each row of a Parquet table, marking existing visits as present."""
    staged_attendance = spark.read.schema(SCHEMAS["staged_attendance"]).parquet(
        args.lines
    )
    batch = maintenance.upsert_visits(
        Store(spark, args.register), staged_attendance, _get_run_time(args)
    )
    return batch.lines.select("line_id", "attendance_id", "outcome")


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet log of updates, soft deletes and deletes in order."""
    changes = spark.read.schema(SCHEMAS["record_changes"]).parquet(args.changes)
    maintenance.replay_change_log(
        Store(spark, args.register), changes, _get_run_time(args)
    )


def _refresh_ages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute ages and age groups, and count the children whose group changed."""
    refreshed = maintenance.refresh_ages(
        Store(spark, args.register), _get_run_time(args)
    )
    return refreshed.filter("moved").groupBy("old_age_group", "age_group").count()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the tables into a small number of files per partition."""
    maintenance.compact(Store(spark, args.register))


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the stored rows that violate each constraint."""
    return audit_tables(read_register_tables(_get_current_snapshot(spark, args)))


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the dashboard's datasets, and show the scorecards."""
    dashboard = publishing.publish_dashboard(
        _get_current_snapshot(spark, args),
        Store(spark, args.folder),
        _get_run_time(args).date(),
    )
    for name in dashboard.datasets:
        print(f"{name}: {', '.join(dashboard.folders(name)) or 'no rows'}")
    return dashboard.read("dashboard_scorecards")


def _roster(spark: SparkSession, args: Namespace) -> None:
    """Export the roster, filtered and sorted, as CSV files in <folder>/roster."""
    tables = read_register_tables(_get_current_snapshot(spark, args))
    publishing.export_roster(
        tables.children, tables.parents, args.folder, args.search, args.sort
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the three tables as CSV."""
    _print_paths(
        export_tables(
            read_register_tables(_get_current_snapshot(spark, args)), args.folder
        )
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a query over the register's tables, views and age functions."""
    tables = read_register_tables(_get_current_snapshot(spark, args))
    for table, df in tables.items():
        df.createOrReplaceTempView(table.name)
    publishing.create_views(tables, _get_run_time(args).date())
    return spark.sql(args.query)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the register's tables with those extracted from a relational database."""
    database_sync.extract(
        _read_database_config(spark, args), Store(spark, args.register)
    )


def _load_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every form export in a landing folder into a relational database."""
    sinks = _read_database_config(spark, args), Store(spark, args.quarantine)
    return database_sync.load_exports_into_database(
        *sinks, args.landing, _get_run_time(args), _build_form_options(args)
    )


def _build_form_options(args: Namespace) -> FormOptions:
    return FormOptions(
        common_timestamps=args.common_timestamps,
        timestamp_formats=args.timestamp_formats,
    )


def _refresh_dashboard(args: Namespace, state: Snapshot) -> None:
    if args.dashboard:
        publishing.publish_dashboard(
            state, Store(state.store.spark, args.dashboard), _get_run_time(args).date()
        )


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now()


def _get_current_snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    return Store(spark, args.register).current()


def _read_database_config(spark: SparkSession, args: Namespace) -> Database:
    """Read the database connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(spark, **json.loads(Path(args.connection).read_text()))


def _print_paths(export: CsvExport) -> None:
    for name in export.schemas:
        print(f"{name}: {export.path(name) or 'no rows'}")


def _print_rows(df: DataFrame) -> None:
    """Print every row, fetching one partition at a time to the driver."""
    for values in chain([df.columns], df.toLocalIterator()):
        print(
            "|",
            " | ".join("NULL" if value is None else str(value) for value in values),
            "|",
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kinroll",
        description="Keep a register of parents, children and attendance.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument)
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="ISO date and time (default: now)",
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result as CSV instead of printing it",
        )
        return command

    def add_form_job(name: str, handler: Callable, *arguments: str) -> ArgumentParser:
        command = add_job(name, handler, *arguments)
        command.add_argument(
            "--common-timestamps",
            action="store_true",
            help="accept other locales' styles too",
        )
        command.add_argument(
            "--timestamp-formats",
            nargs="+",
            default=(),
            help="further Spark datetime patterns",
        )
        if "register" in arguments:
            command.add_argument(
                "--dashboard",
                metavar="FOLDER",
                help="publish the dashboard after each load",
            )
        return command

    add_job("init", _init, "register").add_argument("--from-parquet", metavar="FOLDER")
    migrate = add_job("migrate", _migrate, "sheets", "folder")
    migrate.add_argument(
        "--date",
        type=date.fromisoformat,
        required=True,
        help="the day that the sheets record",
    )
    migrate.add_argument(
        "--by",
        choices=["source_id", "phone_number"],
        default="source_id",
        help="merge parents by",
    )
    migrate.add_argument(
        "--csv",
        action="store_true",
        help="read <service name>.csv files, not .xlsx workbooks",
    )
    import_ = add_job("import", _import, "register", "files")
    import_.add_argument("--layout", choices=_LAYOUTS, default="normalized")
    import_.add_argument(
        "--splittable",
        action="store_true",
        help="no cell holds a line break: parse in parallel",
    )
    add_job("merge", _merge, "register", "files").add_argument(
        "--layout", choices=_LAYOUTS, default="normalized"
    )
    add_job("dedupe", _dedupe, "register")
    add_form_job("load", _load, "register", "landing")
    follow = add_form_job(
        "follow", _load_incremental, "register", "landing", "checkpoint"
    )
    follow.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    add_job("add-parents", _add_parents, "register", "requests")
    add_job("add-children", _add_children, "register", "lines")
    add_job("record-visits", _record_visits, "register", "lines")
    add_job("replay", _replay, "register", "changes")
    add_job("refresh-ages", _refresh_ages, "register")
    add_job("compact", _compact, "register")
    add_job("audit", _audit, "register")
    add_job("dashboard", _dashboard, "register", "folder")
    roster = add_job("roster", _roster, "register", "folder")
    roster.add_argument("--search", help="text to look for in names and contacts")
    roster.add_argument("--sort", nargs="+", default=["child_name"], metavar="COLUMN")
    add_job("export", _export, "register", "folder")
    add_job("sql", _sql, "register", "query")
    add_job("extract", _extract, "register", "connection")
    add_form_job("load-database", _load_database, "connection", "landing", "quarantine")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kinroll").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None and args.output:
        _print_paths(export_csv({"result": result}, args.output))
    elif result is not None:
        _print_rows(result)

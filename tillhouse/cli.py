"""The command line. It exits with 1 when the data fails a check, and with 2 on wrong usage."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.catalog import MERGE_JOBS, QUERIES, STREAM_JOBS
from tillhouse.errors import DataQualityError
from tillhouse.functions import as_column
from tillhouse.functions.csv import Dialect
from tillhouse.incremental.exports import merge_exports
from tillhouse.model.silver import ValueFormats
from tillhouse.model.warehouse import Warehouse
from tillhouse.plans import daily, reports
from tillhouse.plans.daily import RunOptions, RunStatus
from tillhouse.plans.ingest import describe_bronze
from tillhouse.plans.queries import rebuild_from_bronze
from tillhouse.quality.deliveries import check_deliveries
from tillhouse.session import build_session
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.exports import file_manifest
from tillhouse.storage.lake import Lake, parse_run_date
from tillhouse.storage.merging import MergeStore
from tillhouse.storage.scratch import Scratch
from tillhouse.streaming.feeds import start_merge_stream, read_feed

log = logging.getLogger(__name__)


def _build_value_formats(args: Namespace) -> ValueFormats:
    return ValueFormats(args.decimal_mark, args.time_pattern)


def _build_run_options(args: Namespace) -> RunOptions:
    dialect = Dialect(args.separator, args.encoding)
    return RunOptions(
        dialect,
        _build_value_formats(args),
        skip_undelivered=getattr(args, "skip_undelivered", False),
    )


def _open_lake(args: Namespace) -> Lake:
    run_date = parse_run_date(args.run_date)
    return Lake(build_session(), args.base_dir, run_date)


def _open_published_warehouse(args: Namespace) -> Warehouse:
    """While a date is being run again, its tables are a mix of old and new ones."""
    day = _open_lake(args)
    if daily.run_status(day) is not RunStatus.PUBLISHED:
        raise DataQualityError(f"{day.run_date} is not published")
    return Warehouse.published(day)


def _show_report(report: DataFrame, args: Namespace) -> None:
    report.show(args.rows, truncate=60)


def precheck(args: Namespace) -> bool:
    """List and check one date's source folder without loading it."""
    options = _build_run_options(args)
    day = _open_lake(args)
    with Scratch(day.spark) as scratch:
        delivery = ExportArchive.of(options.exports(day), scratch)
        _show_report(
            file_manifest(delivery.files(), delivery.all_records).orderBy("file_name"),
            args,
        )
        checks = scratch.materialize(check_deliveries(delivery, args.time_pattern))
        _show_report(checks.orderBy("dataset"), args)
        return {check.passed for check in checks.collect()} == {True}


def run(args: Namespace) -> bool:
    """Take one date from its CSV exports to the audited star schema."""
    options = _build_run_options(args)
    day = _open_lake(args)
    status = daily.run_day(
        day.spark, day.base_dir, day.run_date, options, resume=args.resume
    )
    _show_report(reports.run_report(day), args)
    return status in (RunStatus.PUBLISHED, RunStatus.SKIPPED)


def backfill(args: Namespace) -> bool:
    """Run every date of a range."""
    options = _build_run_options(args)
    run_dates = daily.date_range(args.first, args.last)
    lake = Lake(build_session(), args.base_dir)
    statuses = daily.run_backfill(
        lake.spark,
        lake.base_dir,
        run_dates,
        options,
        resume=args.resume,
        dates_at_once=args.dates_at_once,
    )
    _show_report(reports.backfill_report(lake, statuses).orderBy("run_date"), args)
    return set(statuses.values()) <= {RunStatus.PUBLISHED, RunStatus.SKIPPED}


def ingest(args: Namespace) -> bool:
    """Load one date's recognised files, or only the named ones, into Bronze."""
    options = _build_run_options(args)
    day = _open_lake(args)
    if args.names:
        _show_report(
            daily.ingest_files(
                day.spark, day.base_dir, day.run_date, args.names, options
            ),
            args,
        )
        return True
    files = daily.ingest_day(day.spark, day.base_dir, day.run_date, options)
    _show_report(describe_bronze(day, files).orderBy("dataset", "column_no"), args)
    return bool(files)


def load(args: Namespace) -> bool:
    """Load one file from any path into a Bronze table of your choice, to rescue a misnamed export."""
    day = _open_lake(args)
    fields = daily.ingest_file(
        day.spark,
        day.base_dir,
        day.run_date,
        args.path,
        args.table,
        _build_run_options(args),
    )
    _show_report(fields.orderBy("record_no", "column_no"), args)
    return not fields.isEmpty()


def checklist(args: Namespace) -> bool:
    """Go through the closing checks of one date's stored tables."""
    day = _open_lake(args)
    checks = reports.build_checklist(day, [day.run_date])
    _show_report(checks, args)
    return checks.filter("NOT passed").isEmpty()


def rebuild(args: Namespace) -> bool:
    """Build one star schema from the Bronze of all dates, without the source files."""
    lake = Lake(build_session(), args.base_dir)
    history = Warehouse.across_dates(lake, _build_value_formats(args))
    _show_report(rebuild_from_bronze(lake.spark, history, args.output_dir), args)
    return True


def merge(args: Namespace) -> bool:
    """Merge one date's Bronze into a table that is kept current across dates."""
    day = _open_lake(args)
    if daily.run_status(day) is RunStatus.STARTED:
        raise DataQualityError(f"the ingestion of {day.run_date} has not finished")
    bronze = Warehouse.across_dates(day, _build_value_formats(args), [day.run_date])
    if not merge_exports(
        MergeStore(day.spark, args.store),
        MERGE_JOBS[args.table],
        bronze,
        [day.run_date],
    ):
        log.info("%s was merged before", day.run_date)
    return True


def stream(args: Namespace) -> bool:
    """Keep a live table current from folders in which Bronze rows land."""
    job = STREAM_JOBS[args.table]
    if len(args.feeds) != len(job.datasets):
        wanted = " and ".join(dataset.name for dataset in job.datasets)
        raise ValueError(f"{args.table} reads the feeds of {wanted}")
    spark = build_session()
    feeds = [
        read_feed(spark, path, kind.history_schema)
        for path, kind in zip(args.feeds, job.datasets)
    ]
    start_merge_stream(
        MergeStore(spark, args.store),
        job,
        feeds,
        _build_value_formats(args),
        args.interval,
    ).awaitTermination()
    return True


def query(args: Namespace) -> bool:
    """Run a query on the published tables of one date, on all dates, or on a folder of input tables."""
    function = QUERIES[args.name]
    parameters = inspect.signature(function).parameters
    chosen = {
        name: value
        for name in ("output_dir", "strict")
        if (value := getattr(args, name))
    }
    if unknown := chosen.keys() - parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    if "data_dir" in parameters and not args.data_dir:
        raise ValueError(
            f"{args.name} reads tables that no run stores, so it needs --data-dir"
        )
    spark = build_session()
    if "data_dir" in parameters:
        data = args.data_dir
    elif args.data_dir:
        data = Warehouse.open(
            spark, args.data_dir, _build_value_formats(args), unknown_columns=True
        )
    elif args.all_dates:
        data = Warehouse.across_dates(
            Lake(spark, args.base_dir), _build_value_formats(args)
        )
    else:
        data = _open_published_warehouse(args)
    result = function(spark, data, **chosen)
    if args.save:
        result.write.parquet(args.save)
    else:
        ranks = [name for name in result.columns if name.endswith("_rank")]
        _show_report(result.orderBy(*map(as_column, [*ranks, *result.columns])), args)
    return True


def queries(_: Namespace) -> bool:
    """List the queries."""
    for name, function in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
    return True


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    lake, day, dialect, formats, shown, resume = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    lake.add_argument(
        "--base-dir",
        default=os.getenv("BASE_DIR", "."),
        help="default: $BASE_DIR or here",
    )
    day.add_argument(
        "--run-date",
        default=os.getenv("RUN_DATE") or None,
        help="YYYY-MM-DD; default: $RUN_DATE or today",
    )
    dialect.add_argument("--separator", default=",")
    dialect.add_argument("--encoding", default="utf-8")
    formats.add_argument(
        "--decimal-mark", default=",", choices=[",", "."], metavar="MARK", help=", or ."
    )
    formats.add_argument(
        "--time-pattern", help="such as 'dd/MM/yyyy HH:mm'; default: ISO"
    )
    shown.add_argument(
        "--rows", type=int, default=50, help="how many rows of the report to print"
    )
    resume.add_argument(
        "--resume",
        action="store_true",
        help="carry on after a stop instead of replacing",
    )
    skip = ArgumentParser(add_help=False)
    skip.add_argument(
        "--skip-undelivered",
        action="store_true",
        help="keep what is stored for a date without any file",
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], bool], *options: ArgumentParser
    ) -> ArgumentParser:
        summary = action.__doc__
        added = commands.add_parser(
            action.__name__, parents=options, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added

    command(precheck, lake, day, dialect, formats, shown)
    command(run, lake, day, dialect, formats, shown, resume, skip)
    added = command(backfill, lake, dialect, formats, shown, resume, skip)
    added.add_argument("first", help="YYYY-MM-DD")
    added.add_argument("last", help="YYYY-MM-DD, included")
    added.add_argument("--dates-at-once", type=int, default=daily.MAX_CONCURRENT_DATES)
    added = command(ingest, lake, day, dialect, formats, shown, skip)
    added.add_argument("names", nargs="*", help="file names without .csv")
    added = command(load, lake, day, dialect, formats, shown)
    added.add_argument("path")
    added.add_argument("table", help="such as order_items")
    command(checklist, lake, day, shown)
    added = command(rebuild, lake, formats, shown)
    added.add_argument(
        "--output-dir", required=True, help="a folder other than the base folder"
    )
    added = command(merge, lake, day, formats)
    added.add_argument("table", choices=MERGE_JOBS)
    added.add_argument("--store", required=True, help="the table's own folder")
    added = command(stream, formats)
    added.add_argument("table", choices=STREAM_JOBS)
    added.add_argument(
        "feeds", nargs="+", help="one landing folder per dataset that the table reads"
    )
    added.add_argument("--store", required=True, help="the table's own folder")
    added.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    added = command(query, lake, day, formats, shown)
    added.add_argument("name", choices=QUERIES, metavar="NAME")
    source = added.add_mutually_exclusive_group()
    source.add_argument(
        "--all-dates", action="store_true", help="read the Bronze of all dates as one"
    )
    source.add_argument(
        "--data-dir", help="the folder of a Bronze history and an export archive"
    )
    added.add_argument(
        "--output-dir", help="where a query that stores tables puts them"
    )
    added.add_argument(
        "--strict", action="store_true", help="fail when a check does not pass"
    )
    added.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    command(queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return 0 if args.action(args) else 1
    except (DataQualityError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    except ValueError as error:
        parser.error(str(error))

"""Daily runs and backfills, from a date's CSV exports to its audited star schema.

Each date is an independent snapshot, so dates can run in any order and be overwritten individually. Each
date's status is recorded in `<base_dir>/runs/`, which lets an interrupted backfill resume.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.errors import DataQualityError
from tillhouse.functions.csv import Dialect
from tillhouse.model.publish import publish_model
from tillhouse.model.silver import ValueFormats
from tillhouse.model.warehouse import GOLD_TABLES, LAYER_BY_TABLE, Warehouse
from tillhouse.operators.control import create_small_table
from tillhouse.plans.ingest import (
    FIELDS_SCHEMA,
    bronze_fields,
    ingest_all,
    ingest_named,
    write_bronze_tables,
)
from tillhouse.quality.integrity import integrity_summary
from tillhouse.session import run_in_parallel
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import DATASETS
from tillhouse.sources.exports import Exports
from tillhouse.sources.folders import CsvFiles
from tillhouse.storage.files import join_path
from tillhouse.storage.lake import AUDIT, BRONZE, Lake, parse_run_date

log = logging.getLogger(__name__)

INTEGRITY_SUMMARY = "integrity_summary"
MAX_CONCURRENT_DATES = 6


class RunStatus(StrEnum):
    """Status of a date's run. `SKIPPED` is returned but never persisted, so the date keeps its previous status."""

    STARTED = "started"
    INGESTED = "ingested"
    MISSING_SOURCE = "missing_source"
    FAILED_CHECK = "failed_check"
    PUBLISHED = "published"
    SKIPPED = "skipped"

    @property
    def is_final(self) -> bool:
        return self not in (RunStatus.STARTED, RunStatus.INGESTED)


@dataclass(frozen=True)
class RunOptions:
    """Run configuration: export formats, an optional source `archive` and a progress callback.

    By default, a run overwrites its date even if no files were delivered. If source folders get purged,
    Bronze is the only remaining copy; set `skip_undelivered` to leave dates with no files unchanged.
    """

    dialect: Dialect = Dialect()
    formats: ValueFormats = ValueFormats()
    archive: ExportArchive | None = None
    on_write: Callable[[str, str], None] | None = None
    skip_undelivered: bool = False

    def exports(self, day: Lake) -> Exports:
        """Return the exports for the lake's run date, from the archive if set, otherwise from the source folder."""
        if self.archive:
            return self.archive.on(day.run_date)
        return CsvFiles.delivered_on(
            day.spark, day.base_dir, day.run_date, self.dialect
        )

    def file_at(self, day: Lake, path: str) -> Exports:
        """Return the file at `path` as an export for the lake's run date."""
        return CsvFiles(day.spark, [day.files.entry(path)], day.run_date, self.dialect)


def _status_file(day: Lake) -> str:
    return join_path(day.base_dir, "runs", f"{day.run_date}.json")


def run_status(day: Lake) -> RunStatus | None:
    """Return the last recorded status of a date, or None if it has never run."""
    record = day.files.read_json(_status_file(day))
    return RunStatus(record["status"]) if record else None


def record_status(day: Lake, status: RunStatus) -> RunStatus:
    """Persist, log and return a date's run status."""
    day.files.write_json(_status_file(day), {"status": status})
    log.info("%s: %s", day.run_date, status)
    return status


def _ingest(day: Lake, options: RunOptions) -> list[Row] | None:
    """Overwrite a date's Bronze tables and return the ingested files, or None if the date is skipped."""
    exports = options.exports(day)
    if options.skip_undelivered and exports.files().isEmpty():
        log.warning("%s: skipped, as nothing was delivered", day.run_date)
        return None
    record_status(day, RunStatus.STARTED)
    ingested_files = ingest_all(day, exports)
    record_status(day, RunStatus.INGESTED)
    return ingested_files


def ingest_day(
    spark: SparkSession,
    base_dir: str,
    run_date: date | str | None = None,
    options: RunOptions = RunOptions(),
) -> list[Row]:
    """Run only the ingestion step and return the ingested files. A resumed run continues from Bronze."""
    return (
        _ingest(Lake(spark, base_dir, on_write=options.on_write).on(run_date), options)
        or []
    )


def _mark_unfinished(
    spark: SparkSession, base_dir: str, run_date: date | str | None, options: RunOptions
) -> Lake:
    """Reset a finished date to `INGESTED` before its Bronze tables change, and return the date's lake."""
    day = Lake(spark, base_dir, on_write=options.on_write).on(run_date)
    last_status = run_status(day)
    if last_status and last_status.is_final:
        record_status(day, RunStatus.INGESTED)
    return day


def ingest_files(
    spark: SparkSession,
    base_dir: str,
    run_date: date | str | None,
    names: Sequence[str],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Ingest only the named files for a date; see `ingest_named`. A finished date is reset to `INGESTED`."""
    day = _mark_unfinished(spark, base_dir, run_date, options)
    return ingest_named(day, options.exports(day), names)


def ingest_file(
    spark: SparkSession,
    base_dir: str,
    run_date: date | str | None,
    path: str,
    table: str,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Overwrite a date's Bronze `table` from `path`, regardless of file name, and return its `bronze_fields`.

    Malformed records are quarantined, and a finished date is reset to `INGESTED` so that a resumed run
    reprocesses it from Bronze. An empty file is a no-op.
    """
    exports = options.file_at(Lake(spark, base_dir).on(run_date), str(path))
    file = exports.files().first()
    if file.column_names is None:
        log.warning("%s is empty", path)
        return create_small_table(spark, [], FIELDS_SCHEMA)
    day = _mark_unfinished(spark, base_dir, file.run_date, options)
    write_bronze_tables(day, exports, {table: file})
    return bronze_fields(day, table, file.column_names)


def _drop_stale_tables(day: Lake, tables: Iterable[str]) -> None:
    """Drop `tables` and the integrity summary, so a run that stops early leaves no stale downstream output."""
    day.withdraw(AUDIT, INTEGRITY_SUMMARY)
    for name in tables:
        day.withdraw(LAYER_BY_TABLE[name], name)


def _process_from_bronze(day: Lake, formats: ValueFormats) -> RunStatus:
    """Build a date's Silver, Gold and audit tables from Bronze, stopping on a missing source or failed check."""
    if missing := [name for name in DATASETS if not day.has(BRONZE, name)]:
        log.error("%s: no export of %s", day.run_date, ", ".join(missing))
        _drop_stale_tables(day, LAYER_BY_TABLE)
        return RunStatus.MISSING_SOURCE
    warehouse = Warehouse.over_bronze(day, formats)
    try:
        publish_model(warehouse, day, strict=True)
    except DataQualityError as error:
        log.error("%s: %s", day.run_date, error)
        _drop_stale_tables(day, GOLD_TABLES)
        return RunStatus.FAILED_CHECK
    day.save(AUDIT, INTEGRITY_SUMMARY, integrity_summary(warehouse))
    return RunStatus.PUBLISHED


def run_day(
    spark: SparkSession,
    base_dir: str,
    run_date: date | str | None = None,
    options: RunOptions = RunOptions(),
    *,
    resume: bool = False,
) -> RunStatus:
    """Run the pipeline for one date (today by default), overwriting any previous output for that date.

    The run stops after Bronze if an export is missing, and after Silver if an order has no valid
    timestamp. With `resume`, a finished date is left unchanged and a completed ingestion is not repeated.
    """
    day = Lake(spark, base_dir, on_write=options.on_write).on(run_date)
    last_status = run_status(day) if resume else None
    if last_status and last_status.is_final:
        return last_status
    if last_status is not RunStatus.INGESTED and _ingest(day, options) is None:
        return RunStatus.SKIPPED
    return record_status(day, _process_from_bronze(day, options.formats))


def date_range(start_date: date | str, end_date: date | str) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    start = parse_run_date(start_date)
    end = parse_run_date(end_date)
    if start > end:
        raise ValueError(f"the range from {start} to {end} runs backwards")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def run_backfill(
    spark: SparkSession,
    base_dir: str,
    run_dates: Iterable[date | str],
    options: RunOptions = RunOptions(),
    *,
    resume: bool = False,
    dates_at_once: int = MAX_CONCURRENT_DATES,
) -> dict[date, RunStatus]:
    """Run several dates in parallel. All dates are validated up front, and one failure does not stop the others."""
    days = sorted(set(map(parse_run_date, run_dates)))
    statuses = run_in_parallel(
        spark,
        lambda day: run_day(spark, base_dir, day, options, resume=resume),
        days,
        dates_at_once,
    )
    return dict(zip(days, statuses))

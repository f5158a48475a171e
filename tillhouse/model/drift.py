"""Schema drift handling for the daily assignment exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.model import silver
from tillhouse.operators.control import create_small_table
from tillhouse.session import run_in_parallel
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import ASSIGNMENTS
from tillhouse.sources.records import build_bronze_table, parse_records
from tillhouse.storage.lake import SILVER, Lake

TABLE = "silver_staff_assignment"


def _clean_assignments(bronze: DataFrame) -> DataFrame:
    mismatches = list(silver.order_id_mismatches(bronze).values())
    ids_agree = ~F.greatest(*mismatches) if mismatches else F.lit(None).cast("boolean")
    return silver.staff_assignment(bronze.withColumn("ids_agree", ids_agree))


def clean_assignment_exports(archive: ExportArchive, lake: Lake) -> DataFrame:
    """Write each date's assignments to Silver with that date's schema and return the union of all dates.

    `ids_agree` indicates whether the three order ids match, and is null if any was not exported.
    """

    def process_file(file: Row) -> None:
        records = archive.records([file.file_id])
        parsed = parse_records(records, len(file.column_names), archive.dialect)
        bronze = build_bronze_table(parsed, file.column_names, ASSIGNMENTS.name)
        lake.on(file.run_date).save(SILVER, TABLE, _clean_assignments(bronze))

    files = archive.ingested_files(ASSIGNMENTS).collect()
    if not files:
        return _clean_assignments(
            create_small_table(lake.spark, [], "row_no bigint, run_date date")
        )
    run_in_parallel(lake.spark, process_file, files)
    return lake.read_dates(SILVER, TABLE, [file.run_date for file in files])

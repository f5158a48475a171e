"""Ingest a day's export files into Bronze as raw strings, preserving record order."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.functions import as_column, quote_identifier
from tillhouse.operators.control import create_small_table
from tillhouse.operators.ranking import with_global_rank
from tillhouse.operators.rows import union_all
from tillhouse.session import run_in_parallel
from tillhouse.sources.datasets import DATASETS, LOADER_COLUMNS, infer_dataset
from tillhouse.sources.exports import CSV_SUFFIX, INGESTED, Exports, route_files
from tillhouse.sources.records import (
    build_bronze_columns,
    parse_records,
    resolve_column_names,
)
from tillhouse.storage.files import join_path, literal_path
from tillhouse.storage.lake import BRONZE, QUARANTINE, Lake
from tillhouse.storage.scratch import Scratch

log = logging.getLogger(__name__)

FIELDS_SCHEMA = (
    "run_date date, target_table string, record_no bigint, column_no int, column_name string,"
    " field_value string, rejected_rows bigint"
)
_SUMMARY_SCHEMA = (
    "run_date date, dataset string, row_count bigint, filled array<bigint>,"
    " first_row array<string>, last_row array<string>"
)


def _write_parsed_records(lake: Lake, table: str, file: Row, parsed: DataFrame) -> None:
    """Write a file's accepted and rejected records in one partitioned write, so each is parsed only once.

    The accepted partition is promoted to Bronze without a rewrite. A rejected record is staged
    with its rejection reason and raw bytes packed into its first field.
    """
    is_accepted = F.col("reason").isNull()
    error_payload = F.array(
        F.concat_ws(":", "reason", F.col("record_bytes").cast("string"))
    )
    fields = parsed.withColumn(
        "field_values",
        F.when(is_accepted, F.col("field_values")).otherwise(error_payload),
    )
    partition_col = resolve_column_names([*file.column_names, "accepted"], table)[-1]
    df = fields.select(
        "row_no",
        *build_bronze_columns(file.column_names, table),
        is_accepted.alias(partition_col),
    )
    with Scratch(lake.spark, join_path(lake.base_dir, BRONZE)) as staging:
        staging_path = join_path(staging.folder, "records")
        df.write.partitionBy(partition_col).parquet(staging_path)
        staged = lake.spark.read.schema(df.schema).parquet(literal_path(staging_path))
        payload_col = as_column(df.columns[1])
        reason = F.substring_index(payload_col, ":", 1)
        rejected = staged.filter(~F.col(partition_col)).select(
            F.lit(file.file_name).alias("file_name"),
            "row_no",
            reason.alias("reason"),
            F.substr(payload_col.cast("binary"), F.length(reason) + 2).alias(
                "record_bytes"
            ),
        )
        lake.save(QUARANTINE, table, rejected)
        lake.adopt(
            BRONZE,
            table,
            join_path(staging_path, f"{partition_col}=true"),
            df.schema[:-1],
        )


def write_bronze_tables(lake: Lake, exports: Exports, files: Mapping[str, Row]) -> None:
    """Overwrite Bronze tables and their quarantine tables. `files` maps each table to its row of `exports.files`."""
    with Scratch(lake.spark) as scratch:
        records = exports.records([file.file_id for file in files.values()], scratch)

        def write_table(table: str) -> None:
            file = files[table]
            file_df = records.filter(F.col("file_id") == file.file_id)
            _write_parsed_records(
                lake,
                table,
                file,
                parse_records(file_df, len(file.column_names), exports.dialect),
            )

        run_in_parallel(lake.spark, write_table, files)


def ingest_all(lake: Lake, exports: Exports) -> list[Row]:
    """Overwrite the lake's Bronze tables with the recognised files in `exports`, and return those files.

    Skipped files are logged. If a dataset has no file, its existing Bronze and quarantine tables are dropped.
    """
    files_by_dataset = {}
    for file in route_files(exports.files()).collect():
        if file.status == INGESTED:
            files_by_dataset[file.dataset] = file
        else:
            log.warning(
                "%s: skipped %s (%s)", file.run_date, file.file_name, file.status
            )
    write_bronze_tables(lake, exports, files_by_dataset)
    for dataset in DATASETS.keys() - files_by_dataset.keys():
        lake.withdraw(BRONZE, dataset)
        lake.withdraw(QUARANTINE, dataset)
    return list(files_by_dataset.values())


def ingest_named(lake: Lake, exports: Exports, names: Sequence[str]) -> DataFrame:
    """Ingest only the files `<name>.csv`, leaving all other Bronze tables unchanged.

    A name that matches no dataset gets its own table. If several files map to the same table, the
    last one requested is used. Returns each name's `target_table`, its `status` (ingested, overwritten
    or missing) and the `row_count` written.
    """
    name = F.col("requested_name")
    is_missing = F.col("column_names").isNull()
    requests = create_small_table(
        lake.spark, enumerate(names), "place int, requested_name string"
    ).select(
        "*",
        F.concat(name, F.lit(CSV_SUFFIX)).alias("file_name"),
        F.coalesce(infer_dataset(name), name).alias("target_table"),
    )
    files = (
        exports.files()
        .groupBy("file_name")
        .agg(
            F.max("file_id").alias("file_id"),
            F.max_by("column_names", "file_id").alias("column_names"),
        )
    )
    last_found_index = F.max(F.when(~is_missing, F.col("place"))).over(
        Window.partitionBy("target_table")
    )
    status = F.when(is_missing, "missing").when(
        F.col("place") < last_found_index, "overwritten"
    )
    resolved = requests.join(files, "file_name", "left").withColumn(
        "status", status.otherwise(INGESTED)
    )
    plan = sorted(resolved.collect(), key=lambda request: request.place)
    write_bronze_tables(
        lake,
        exports,
        {file.target_table: file for file in plan if file.status == INGESTED},
    )

    def build_result_row(file: Row) -> tuple[str, str, str, int | None]:
        if file.status == "missing":
            log.warning(
                "%s: there is no file %s to ingest", lake.run_date, file.file_name
            )
        row_count = (
            lake.read(BRONZE, file.target_table).count()
            if file.status == INGESTED
            else None
        )
        return file.requested_name, file.target_table, file.status, row_count

    return create_small_table(
        lake.spark,
        run_in_parallel(lake.spark, build_result_row, plan),
        "requested_name string, target_table string, status string, row_count bigint",
    )


def describe_bronze(lake: Lake, files: Sequence[Row]) -> DataFrame:
    """Profile each header column of the files loaded by `ingest_all`: null count, first value and last value.

    All dates on which a dataset has the same columns are read in one scan.
    """
    dates_by_schema = defaultdict(set)
    for file in files:
        bronze_df = lake.on(file.run_date).read(BRONZE, file.dataset)
        columns = tuple(
            quote_identifier(name)
            for name in bronze_df.columns
            if name not in LOADER_COLUMNS
        )
        dates_by_schema[file.dataset, columns].add(file.run_date)
    summaries = [create_small_table(lake.spark, [], _SUMMARY_SCHEMA)]
    for (dataset, columns), run_dates in dates_by_schema.items():
        agg_exprs = [
            # Including collect_set makes Spark use hash-based instead of sort-based aggregation.
            f"collect_set('{dataset}')[0] AS dataset",
            "count(*) AS row_count",
            f"array({', '.join(f'count({column})' for column in columns)}) AS filled",
            f"min_by(array({', '.join(columns)}), row_no) AS first_row",
            f"max_by(array({', '.join(columns)}), row_no) AS last_row",
        ]
        snapshots = lake.read_dates(BRONZE, dataset, sorted(run_dates))
        summaries.append(snapshots.groupBy("run_date").agg(*map(F.expr, agg_exprs)))
    headers = create_small_table(
        lake.spark,
        [
            (file.run_date, file.dataset, file.file_name, file.column_names)
            for file in files
        ],
        "run_date date, dataset string, file_name string, names array<string>",
    )
    return (
        headers.join(union_all(summaries), ["run_date", "dataset"], "left")
        .select("*", F.posexplode("names").alias("place", "column_name"))
        .selectExpr(
            "run_date",
            "dataset",
            "place + 1 AS column_no",
            "column_name",
            "file_name",
            "coalesce(row_count, 0) AS row_count",
            "coalesce(row_count - filled[place], 0) AS null_count",
            "first_row[place] AS first_value",
            "last_row[place] AS last_value",
        )
    )


def bronze_fields(day: Lake, table: str, column_names: Sequence[str]) -> DataFrame:
    """Unpivot a stored Bronze table to `FIELDS_SCHEMA`, with one row per record and header column."""
    bronze_df = day.read(BRONZE, table)
    values = F.array(*map(as_column, bronze_df.drop(*LOADER_COLUMNS).columns)).alias(
        "values"
    )
    records = with_global_rank(
        bronze_df.select("row_no", values), ["row_no"], "record_no"
    )
    return records.select(
        "record_no", F.posexplode("values").alias("place", "field_value")
    ).select(
        F.lit(day.run_date).alias("run_date"),
        F.lit(table).alias("target_table"),
        "record_no",
        (F.col("place") + 1).alias("column_no"),
        F.lit(list(column_names))[F.col("place")].alias("column_name"),
        "field_value",
        F.lit(day.read(QUARANTINE, table).count())
        .cast("bigint")
        .alias("rejected_rows"),
    )

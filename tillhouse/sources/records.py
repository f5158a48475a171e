"""Parse raw CSV records into Bronze rows. Records are validated independently, so there is no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv import (
    Dialect,
    decode_record,
    field_values,
    has_valid_quoting,
    split_fields,
)
from tillhouse.operators.control import join_control_table
from tillhouse.operators.rows import with_pushdown_barrier
from tillhouse.sources.datasets import DATASETS, LOADER_COLUMNS


def parse_records(
    records: DataFrame, num_columns: Column | int, dialect: Dialect
) -> DataFrame:
    """Add `field_values`, padded with nulls to `num_columns`, and a rejection `reason` (null if valid).

    The reason is the first match among blank, encoding, quoting and surplus_fields.
    """
    num_missing = num_columns - F.array_size("_fields")
    reason = (
        F.when(F.length("record_bytes") == 0, "blank")
        .when(F.isnull("_text"), "encoding")
        .when(~has_valid_quoting("_text", "_fields", dialect), "quoting")
        .when(num_missing < 0, "surplus_fields")
    )
    decoded = records.withColumn("_text", decode_record("record_bytes", dialect))
    validated = with_pushdown_barrier(
        decoded.withColumn("_fields", split_fields("_text", dialect)), reason=reason
    )
    padded_values = F.concat(
        field_values("_fields"), F.array_repeat(F.lit(None).cast("string"), num_missing)
    )
    return validated.select(
        *records.columns, padded_values.alias("field_values"), "reason"
    )


def parse_files(records: DataFrame, files: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse the records of `files` using each file's header. Other records are filtered out in the scan.

    `files` is collected because it has only a few rows per run date. `records` may be a streaming DataFrame.
    """
    listing = files.collect()
    selected_records = records.filter(
        F.col("file_id").isin([file.file_id for file in listing])
    )
    with_headers = join_control_table(
        selected_records, listing, files.schema, "file_id"
    )
    return parse_records(with_headers, F.array_size("column_names"), dialect)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records to load into Bronze."""
    return parsed.filter("reason IS NULL")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected records to quarantine."""
    return parsed.filter("reason IS NOT NULL")


def get_field_by_name(name: Column | str) -> Column:
    """Return a parsed record's value for the first header column called `name`, or null if there is none."""
    position = F.array_position("column_names", F.lit(name)).cast("int")
    return F.get("field_values", position - 1)


def resolve_column_names(
    column_names: Sequence[str], table: str | None = None
) -> list[str]:
    """Map header names to unique column names, preserving the originals where possible.

    Header matching is case-sensitive, but Spark is not. The column number is appended to any name that
    is empty, duplicated, reserved by the loader, or differs from an expected name only by case.
    """
    expected = DATASETS[table].columns if table in DATASETS else []
    reserved_names = {name.lower() for name in [*LOADER_COLUMNS, *expected, ""]}
    resolved_names: list[str] = []
    for column_no, name in enumerate(column_names, start=1):
        if name not in expected or name in resolved_names:
            while name.lower() in reserved_names:
                name = f"{name}_{column_no}"
        reserved_names.add(name.lower())
        resolved_names.append(name)
    return resolved_names


def build_bronze_columns(
    column_names: Sequence[str], table: str | None = None
) -> list[Column]:
    """Build expressions that expand `field_values` into one string column per header column."""
    resolved_names = resolve_column_names(column_names, table)
    return [
        F.expr(f"get(field_values, {index})").alias(name)
        for index, name in enumerate(resolved_names)
    ]


def build_bronze_table(
    parsed: DataFrame, column_names: Sequence[str], table: str | None = None
) -> DataFrame:
    """Return one file's accepted records as `row_no` followed by the columns from `build_bronze_columns`."""
    return filter_accepted(parsed).select(
        "row_no", *build_bronze_columns(column_names, table)
    )

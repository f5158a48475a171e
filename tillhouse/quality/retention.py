"""Detection of Bronze snapshots that later exports have made redundant."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, quote_identifier
from tillhouse.functions.numbers import total
from tillhouse.operators.rows import union_all
from tillhouse.operators.sieve import build_shared_key_bitmap, probe_bitmap
from tillhouse.sources.archive import ExportArchive
from tillhouse.sources.datasets import DATASETS, LOADER_COLUMNS
from tillhouse.sources.records import filter_accepted, get_field_by_name
from tillhouse.storage.scratch import Scratch

# Sentinel day number that cannot collide with a real run date.
_ARCHIVE_DAY = 1 << 32


def _array_index(name: Column, names: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `names`."""
    return F.array_position(names, name).cast("int") - 1


def _length_prefixed(text: Column) -> Column:
    """Prefix a string with its byte length so that concatenation is unambiguous. Nulls are preserved."""
    return F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)


def _content_digest(*fields: Column) -> Column:
    """Hash a row's non-null fields, passed in name order, with SHA-256 so only 32 bytes are shuffled."""
    return F.unhex(F.sha2(F.concat_ws("", *fields), 256))


def _content_columns(table: DataFrame) -> dict[str, str]:
    """Map export column names to a history table's column names, excluding loader columns."""
    return {
        "ID" if name == "id" else name: name
        for name in table.drop(*LOADER_COLUMNS).columns
    }


def _key_columns(table: DataFrame) -> tuple[Column, Column]:
    """Return a table's first bigint column and the matching parsed field. Equal rows have equal keys."""
    dtypes = dict(table.dtypes)
    for name, column in _content_columns(table).items():
        if dtypes[column] == "bigint":
            # Check the format first: failed casts are slow, and entire exports can have ids such as 12.0.
            field = get_field_by_name(name)
            return table[quote_identifier(column)], F.when(
                field.rlike(r"\A-?\d+\z"), field.try_cast("long")
            )
    return F.lit(0), F.lit(0)


def _digest_table_rows(
    table: DataFrame, dataset_no: Column, key: Column, bitmap: DataFrame
) -> DataFrame:
    """Return each history row's digest, or null if `bitmap` shows that its key occurs on no other date."""
    values = {
        name: table[quote_identifier(column)].cast("string")
        for name, column in _content_columns(table).items()
    }
    fields = [
        F.concat(_length_prefixed(F.lit(name)), _length_prefixed(values[name]))
        for name in sorted(values)
    ]
    probed_rows, may_recur = probe_bitmap(table, dataset_no, key, bitmap)
    digest = F.when(may_recur, _content_digest(*fields))
    return probed_rows.select(
        digest.alias("content"), dataset_no.alias("dataset_no"), "run_date"
    )


def _digest_archive_records(
    archive: ExportArchive, dataset_names: Column, key: Column
) -> DataFrame:
    """Return each accepted record's digest and key. Headers are sorted once per file, not per record."""

    def build_layout_entry(name: Column) -> Column:
        return F.struct(
            _length_prefixed(name).alias("label"),
            _array_index(name, "column_names").alias("place"),
        )

    files = archive.ingested_files().select(
        "file_id",
        "run_date",
        "column_names",
        _array_index(F.col("dataset"), dataset_names).alias("dataset_no"),
        F.transform(
            F.sort_array(F.array_distinct("column_names")), build_layout_entry
        ).alias("layout"),
    )
    fields = F.transform(
        "layout",
        lambda entry: F.concat(
            entry.label, _length_prefixed(F.get("field_values", entry.place))
        ),
    )
    digest = _content_digest(fields).alias("content")
    return filter_accepted(archive.parsed(files)).select(
        digest, "dataset_no", "run_date", key.alias("key")
    )


def _digest_bronze_rows(
    tables: Sequence[DataFrame], archive: ExportArchive, dataset_names: Column
) -> DataFrame:
    """Return the digest of every Bronze row. It is null only for rows known to occur on no other date.

    Archive records are parsed once and always hashed, so the bitmap treats the archive as a single day.
    """
    scratch = Scratch(archive.listing.sparkSession)
    keyed_tables = [
        (table, F.lit(dataset_no), *_key_columns(table))
        for dataset_no, table in enumerate(tables)
    ]
    record_keys = [
        F.when(F.col("dataset_no") == dataset_no, key)
        for _, dataset_no, _, key in keyed_tables
    ]
    archive_digests = scratch.materialize(
        _digest_archive_records(
            archive, dataset_names, F.coalesce(*record_keys, F.lit(0))
        )
    )
    day = F.unix_date(F.col("run_date").cast("date")).alias("day")
    key_dfs = [
        table.select(dataset_no.alias("dataset_no"), key.alias("key"), day)
        for table, dataset_no, key, _ in keyed_tables
    ]
    key_dfs.append(
        archive_digests.select("dataset_no", "key", F.lit(_ARCHIVE_DAY).alias("day"))
    )
    bitmap = scratch.materialize(
        build_shared_key_bitmap(
            union_all(key_dfs), *map(F.col, ["dataset_no", "key", "day"])
        )
    )
    table_digests = [
        _digest_table_rows(table, dataset_no, key, bitmap)
        for table, dataset_no, key, _ in keyed_tables
    ]
    return union_all([*table_digests, archive_digests.drop("key")])


def snapshot_coverage(
    history: Mapping[str, DataFrame], archive: ExportArchive
) -> DataFrame:
    """Count total rows and rows that recur later, and report by which date, per run date and dataset.

    A date is `archivable` if all its rows recur. The last copy of a row is never covered, so removing
    all such dates loses no data. Window partitions hold at most one row per date, or per dataset.
    """
    dataset_names = F.lit([*history, *DATASETS])
    digests = _digest_bronze_rows(list(history.values()), archive, dataset_names)
    digest_counts = digests.groupBy("content", "dataset_no", "run_date").count()
    # Put the digest first, since its leading bytes resolve nearly every sort comparison.
    next_date = F.lead("run_date").over(
        Window.partitionBy("content", "dataset_no").orderBy("run_date")
    )
    recurs_on = F.when(F.col("content").isNotNull(), next_date)
    snapshots = (
        digest_counts.withColumn("recurs_on", recurs_on)
        .groupBy("run_date", "dataset_no")
        .agg(
            F.sum("count").alias("row_count"),
            total("count", where=F.col("recurs_on").isNotNull()).alias("covered_rows"),
            F.max("recurs_on").alias("covered_by"),
        )
    )
    is_covered = F.col("covered_rows") == F.col("row_count")
    return snapshots.select(
        "run_date",
        dataset_names[F.col("dataset_no")].alias("dataset"),
        "row_count",
        "covered_rows",
        "covered_by",
        F.bool_and(is_covered).over(Window.partitionBy("run_date")).alias("archivable"),
    )

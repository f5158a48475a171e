"""Control tables built from rows in driver memory, such as one row per file, date or input split."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 64 << 20

Rows = Iterable[Sequence[object]]


def _create_df_with_size(
    spark: SparkSession, rows: Rows, schema: StructType | str
) -> tuple[DataFrame, int]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema), arrow_table.nbytes


def create_small_table(
    spark: SparkSession, rows: Rows, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows` that Spark can scan without starting Python workers."""
    df, _ = _create_df_with_size(spark, rows, schema)
    return df


def join_control_table(
    df: DataFrame, rows: Rows, schema: StructType | str, *keys: str
) -> DataFrame:
    """Join control rows to `df`, broadcasting them if within the size limit and shuffling otherwise."""
    control_df, size_bytes = _create_df_with_size(df.sparkSession, rows, schema)
    return df.join(
        F.broadcast(control_df) if size_bytes <= BROADCAST_LIMIT_BYTES else control_df,
        list(keys),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size as text is within the limit."""
    size_bytes = (
        df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0] or 0
    )
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df

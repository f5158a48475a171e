"""Helpers for running vectorized code on size-bounded chunks and writing files inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.storage.files import HadoopFileSystem, join_path
from tillhouse.storage.scratch import Scratch

MAX_CHUNK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


@cache
def _distribute_library(context: SparkContext) -> None:
    """Ship this package to the executors once per context, so they do not need it installed."""
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    fs = HadoopFileSystem(spark)
    path = join_path(Scratch(spark).folder, f"tillhouse-{uuid4().hex}.zip")
    fs.write_bytes(path, buffer.getvalue())
    context.addPyFile(fs.uri(path))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of rows whose total size is at most `limit`. An oversized row gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Group whole texts into chunks of up to `MAX_CHUNK_BYTES` to limit how much a task processes at once."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` after shipping this package to the executors."""
    _distribute_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    func: Callable[..., pa.Array], result_type: str, text: Column | str, *cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of whole texts, passed as bytes, and any extra columns."""
    _distribute_library(SparkSession.active().sparkContext)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_texts(arrays[0]):
                yield func(*(array[chunk] for array in arrays))

    return F.arrow_udf(run, result_type)(utf8_bytes(text), *cols)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise `FileExistsError` if it is not empty."""
    fs = HadoopFileSystem(spark)
    if fs.entries(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.uri(folder)


@contextmanager
def partition_file(
    folder_uri: str, name_pattern: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the name and output stream of this partition's file, which is moved into place on success.

    Task retries overwrite the file with identical bytes, provided that the rows are sorted.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    name = name_pattern.format(TaskContext.get().partitionId())
    temp_path = join_path(folder, f".draft-{uuid4().hex}")
    with fs.open_output_stream(temp_path) as stream:
        yield name, stream
    fs.move(temp_path, join_path(folder, name))


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file in a shared folder for random-access reads."""
    fs, folder = FileSystem.from_uri(folder_uri)
    return fs.open_input_file(join_path(folder, name))

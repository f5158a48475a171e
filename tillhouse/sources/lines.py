"""Read files as lines per input split, including files whose names Spark does not support."""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.rows import union_all
from tillhouse.storage.files import FileEntry, HadoopFileSystem, literal_path

# Pickle the reader function by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_BATCH = 4 << 20
# Spark skips files that Hadoop treats as hidden, and the local file system fails on names with a colon.
_UNSUPPORTED_FILE_NAME = re.compile(r"\A[._]|:")


def _read_block_lines(
    uri: str, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start within each block of a file, stripping a leading BOM as Spark does."""
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), BYTES_PER_BATCH) as file:
        for block_start in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            file.seek(max(block_start - 1, 0))
            if block_start:
                file.readline()
            elif file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
                file.seek(0)
            while chunk := file.read(
                min(max(block_start + block_bytes - file.tell(), 0), BYTES_PER_BATCH)
            ):
                aligned_chunk = (
                    chunk if chunk.endswith(b"\n") else chunk + file.readline()
                )
                lines = aligned_chunk.removesuffix(b"\n").split(b"\n")
                yield pa.record_batch(
                    {"block": pa.repeat(block_start, len(lines)), "line": lines}
                )


def _read_by_blocks(spark: SparkSession, file: FileEntry) -> DataFrame:
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_tasks = 1 + file.size // block_bytes
    num_tasks = min(
        num_tasks,
        int(spark.conf.get("spark.sql.files.maxPartitionNum", None) or num_tasks),
    )
    block_offsets = spark.range(0, file.size, block_bytes, num_tasks)
    read_blocks = partial(
        _read_block_lines, HadoopFileSystem(spark).uri(file.path), block_bytes
    )
    lines = block_offsets.mapInArrow(read_blocks, "block bigint, line binary")
    return lines.select(
        F.lit(file.name).alias("part"), "block", F.col("line").cast("string")
    )


def read_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read files into rows of `part` (file name), `block` (byte offset) and `line` (without the line feed).

    Lines within a block are contiguous and ordered. Files whose names Spark's reader does not support
    are read by byte range instead, with the same parallelism.
    """
    scans = [
        _read_by_blocks(spark, file)
        for file in files
        if _UNSUPPORTED_FILE_NAME.search(file.name)
    ]
    if paths := [
        literal_path(file.path)
        for file in files
        if not _UNSUPPORTED_FILE_NAME.search(file.name)
    ]:
        columns = (
            "_metadata.file_name AS part",
            "_metadata.file_block_start AS block",
            "value AS line",
        )
        scans.append(spark.read.text(paths, lineSep="\n").selectExpr(*columns))
    return union_all(scans)

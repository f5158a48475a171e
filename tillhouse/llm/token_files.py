"""Store token ids in binary files of patched frame-of-reference (PFOR) blocks, with a document index.

A folder holds `tokens-NNNNNN.pfor` files and the Parquet table `index`, which is written last. Sorted
by name, the files form one stream of all documents in ascending `doc_id` order. Each file contains its
blocks, the byte offset of each block followed by the end offset of the last (8 bytes each), and a
footer. Any document can therefore be read by decoding only its own blocks.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.pfor import BLOCK_SIZE, pack_blocks, unpack_blocks
from tillhouse.llm.segments import SegmentCache, load_tokenizer
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    create_output_folder,
    open_file,
    partition_file,
    chunk_texts,
    utf8_bytes,
)
from tillhouse.llm.texts import binary_array, list_array
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import running_totals
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.files import HadoopFileSystem, join_path, literal_path
from tillhouse.storage.scratch import Scratch

MAGIC = b"PFOR128\x01"
FOOTER = struct.Struct("<QQ8s")  # id count, block index offset, magic bytes
SEGMENTS_PER_CALL = 4096
IDS_PER_READ = 1 << 20


@lru_cache(1)
def _get_encoder(definition: str) -> SegmentCache:
    """Return the worker's cached encoder. Tokenizer parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)

    def encode(segments: list[str]) -> Iterator[bytes]:
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = segments[start : start + SEGMENTS_PER_CALL]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    return SegmentCache(tokenizer, encode)


class _BlockWriter:
    """Buffers token ids and writes them to one file in complete blocks."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self.count = 0
        self._stream = stream
        self._percentile = percentile
        self._pending = np.zeros(0, np.uint32)
        self._sizes = [np.zeros(1, np.int64)]

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._pack(ids)

    def close(self) -> None:
        self._pack(np.repeat(self._pending[-1:], -len(self._pending) % BLOCK_SIZE))
        offsets = np.cumsum(np.concatenate(self._sizes)).astype("<u8")
        self._stream.write(
            offsets.tobytes() + FOOTER.pack(self.count, offsets[-1], MAGIC)
        )

    def _pack(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        if len(full_blocks):
            data, sizes = pack_blocks(
                full_blocks.reshape(-1, BLOCK_SIZE), self._percentile
            )
            self._stream.write(data)
            self._sizes.append(sizes)


def read_ids(file: pa.NativeFile, start: int, stop: int) -> np.ndarray:
    """Read the ids in the non-empty range [`start`, `stop`) from an open token file."""
    count, index_start, magic = FOOTER.unpack(
        file.read_at(FOOTER.size, file.size() - FOOTER.size)
    )
    if magic != MAGIC or stop > count:
        raise ValueError("the token file is damaged or does not belong to this index")
    first = start // BLOCK_SIZE
    last = (stop - 1) // BLOCK_SIZE
    offsets = np.frombuffer(
        file.read_at(8 * (last - first + 2), index_start + 8 * first), "<i8"
    )
    data = np.frombuffer(file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8)
    return unpack_blocks(data, offsets[:-1] - offsets[0]).ravel()[start % BLOCK_SIZE :][
        : stop - start
    ]


def _write_partition(
    folder_uri: str,
    definition: Broadcast,
    end_id: int,
    percentile: float,
    batches: Batches,
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encode = _get_encoder(definition.value)
    with partition_file(folder_uri, "tokens-{:06d}.pfor") as (name, stream):
        writer = _BlockWriter(stream, percentile)
        for batch in chain([first_batch], batches):
            for chunk in chunk_texts(batch["text"]):
                ids, byte_offsets = encode(batch["text"][chunk])
                ends = byte_offsets[1:] // 4
                lengths = np.diff(ends, prepend=0) + 1
                offsets = writer.count + np.cumsum(lengths) - lengths
                writer.append(np.insert(np.frombuffer(ids, np.uint32), ends, end_id))
                columns = [
                    batch["doc_id"][chunk],
                    pa.repeat(name, len(ends)),
                    offsets,
                    lengths,
                ]
                yield pa.record_batch(columns, ["doc_id", "file", "offset", "n_tokens"])
        writer.close()


def write_token_files(
    documents: DataFrame,
    folder: str,
    definition: str,
    end_id: int = 0,
    percentile: float = 90,
) -> DataFrame:
    """Tokenize each (`doc_id`, `text`) row, append `end_id`, and write the ids to a new shared folder.

    Returns the stored index: `doc_id`, `file`, `offset` in the file, `n_tokens`, and `start` in the
    whole stream. One file is written per shuffle partition. `definition` comes from `read_tokenizer`.

    Null or empty text encodes to just `end_id`, and texts are never truncated. Duplicate rows are all
    written, and large groups of them are spread across files. Null ids sort last, and equal ids are
    ordered by text hash. Other columns are ignored, and empty input produces an empty index and no
    token files.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        "doc_id", utf8_bytes(F.make_valid_utf8("text")).alias("text")
    )
    # Identical rows can go in any order, so salt with the source partition id to spread them out.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    salted_df = texts_df.withColumn("origin", F.spark_partition_id())
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    definition_bc = spark.sparkContext.broadcast(definition)
    write = partial(
        _write_partition,
        create_output_folder(spark, folder),
        definition_bc,
        end_id,
        percentile,
    )
    schema = f"{texts_df.drop('text').schema.toDDL()}, file string, offset bigint, n_tokens bigint"
    with Scratch(spark) as scratch:
        entries_df = scratch.materialize(map_batches(sorted_df, write, schema))
        file_totals_df = scratch.materialize(
            entries_df.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
        )
        index_df = lookup_join(
            entries_df,
            running_totals(file_totals_df, ["file"], ids=F.col("ids")),
            "file",
        )
        start = F.col("running_ids") - F.col("ids") + F.col("offset")
        index_df.select(*entries_df.columns, start.alias("start")).write.parquet(
            join_path(folder, "index")
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index written by `write_token_files`."""
    return spark.read.parquet(literal_path(join_path(folder, "index")))


def _read_partition(folder_uri: str, as_bytes: bool, batches: Batches) -> Batches:
    """Read token ids, combining documents that are contiguous in a file into a single read."""
    for batch in batches:
        names, offsets, lengths = (
            batch[column].to_numpy(False) for column in ("file", "offset", "n_tokens")
        )
        is_boundary = (names[1:] != names[:-1]) | (
            offsets[1:] != offsets[:-1] + lengths[:-1]
        )
        is_boundary |= np.diff(offsets // IDS_PER_READ) != 0
        for start, stop in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            relative_offsets = np.cumulative_sum(
                lengths[start:stop], include_initial=True
            )
            with open_file(folder_uri, names[start]) as file:
                ids = read_ids(
                    file, offsets[start], offsets[start] + relative_offsets[-1]
                )
            if as_bytes:
                token_ids = binary_array(ids.astype("<u4"), 4 * relative_offsets).cast(
                    pa.binary()
                )
            else:
                token_ids = list_array(ids.astype(np.int64), relative_offsets)
            yield batch[start:stop].append_column("token_ids", token_ids)


def read_token_files(
    index_df: DataFrame, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Add `token_ids` from the files to any subset of index rows, as arrays or little-endian uint32 bytes."""
    spark = index_df.sparkSession
    partitioned_df = index_df.repartition(
        get_shuffle_partitions(spark), F.floor(F.col("start") / IDS_PER_READ)
    )
    read = partial(_read_partition, HadoopFileSystem(spark).uri(folder), as_bytes)
    schema = f"{index_df.schema.toDDL()}, token_ids {'binary' if as_bytes else 'array<bigint>'}"
    return map_batches(partitioned_df.sortWithinPartitions("start"), read, schema)

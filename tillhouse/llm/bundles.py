"""Read and write records in seekable Zstandard files.

Records are grouped into independently compressed frames. Each file ends with a seek table in the
Zstandard seekable format: a skippable frame listing the compressed and decompressed size of every
frame. Any Zstandard tool decompresses such a file to its concatenated records. The index maps each
record id to a frame and an offset within it, so reading one record decompresses only one frame.
"""

from __future__ import annotations

import struct
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Batches, map_batches, open_file, partition_file
from tillhouse.session import get_shuffle_partitions

INDEX_SCHEMA = (
    "record_id string, file string, frame bigint, offset bigint, length bigint"
)
FRAMES_PER_READ = 16

# Binary layouts and magic numbers of the seek table's frame header and footer.
TABLE_HEADER = struct.Struct("<II")
SKIPPABLE_MAGIC = 0x184D2A5E
TABLE_FOOTER = struct.Struct("<IBI")
SEEKABLE_MAGIC = 0x8F92EAB1


class _FrameWriter:
    """Writes records to one file, flushing a frame once the buffer reaches `frame_bytes`."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._sizes: list[tuple[int, int]] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._sizes), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def close(self) -> None:
        if self._frame:
            self._end_frame()
        footer = TABLE_FOOTER.pack(len(self._sizes), 0, SEEKABLE_MAGIC)
        seek_table = np.array(self._sizes, "<u4").tobytes() + footer
        self._stream.write(
            TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        self._sizes.append(
            (
                self._stream.write(self._compressor.compress(self._frame)),
                len(self._frame),
            )
        )
        self._frame = bytearray()


def read_frame_offsets(file: pa.NativeFile) -> np.ndarray:
    """Read the seek table and return each frame's byte offset, followed by the last frame's end offset."""
    footer_offset = file.size() - TABLE_FOOTER.size
    num_frames, descriptor, magic = TABLE_FOOTER.unpack(
        file.read_at(TABLE_FOOTER.size, footer_offset)
    )
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end in a seek table")
    num_fields = 3 if descriptor & 0x80 else 2
    entries = np.frombuffer(
        file.read_at(
            4 * num_fields * num_frames, footer_offset - 4 * num_fields * num_frames
        ),
        "<u4",
    )
    return np.cumulative_sum(
        entries[::num_fields], dtype=np.int64, include_initial=True
    )


def _write_partition(
    folder_uri: str, name_pattern: str, frame_bytes: int, level: int, batches: Batches
) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    with partition_file(folder_uri, name_pattern) as (file_name, stream):
        writer = _FrameWriter(stream, frame_bytes, level)
        for batch in chain([first_batch], batches):
            frames, offsets = zip(
                *(writer.append(record.as_py()) for record in batch["record"])
            )
            lengths = pc.binary_length(batch["record"]).cast(pa.int64())
            columns = [
                batch["record_id"],
                pa.repeat(file_name, len(batch)),
                frames,
                offsets,
                lengths,
            ]
            yield pa.record_batch(
                columns, ["record_id", "file", "frame", "offset", "length"]
            )
        writer.close()


def write_bundles(
    records_df: DataFrame,
    folder_uri: str,
    name_pattern: str,
    frame_bytes: int,
    level: int,
) -> DataFrame:
    """Write (`record_id`, `record`) rows to one file per partition and return their index.

    The files are written as a side effect of evaluating the index, so persist the result.
    """
    write_fn = partial(_write_partition, folder_uri, name_pattern, frame_bytes, level)
    return map_batches(
        records_df.select("record_id", "record").sortWithinPartitions("record_id"),
        write_fn,
        INDEX_SCHEMA,
    )


def _read_partition(folder_uri: str, batches: Batches) -> Batches:
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_entries in groupby(entries, lambda entry: entry["file"]):
        with open_file(folder_uri, file_name) as file:
            offsets = read_frame_offsets(file)
            for frame, frame_entries in groupby(
                file_entries, lambda entry: entry["frame"]
            ):
                content = zstandard.decompress(
                    file.read_at(offsets[frame + 1] - offsets[frame], offsets[frame])
                )
                records = [
                    content[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                ]
                yield pa.record_batch({"record": records})


def read_bundles(index_df: DataFrame, folder_uri: str) -> DataFrame:
    """Return the `record` for each index row, reading only the frames that contain requested records."""
    locations_df = index_df.select("file", "frame", "offset", "length")
    frame_bucket = F.floor(F.col("frame") / FRAMES_PER_READ)
    partitioned_df = locations_df.repartition(
        get_shuffle_partitions(index_df.sparkSession), "file", frame_bucket
    )
    read_fn = partial(_read_partition, folder_uri)
    return map_batches(
        partitioned_df.sortWithinPartitions("file", "frame"), read_fn, "record binary"
    )

"""Word splitting, both as Spark expressions and on Arrow chunks of texts inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LOWERCASE_TABLE = bytes(range(256)).lower()


def document_key() -> Column:
    """Return a non-null composite key that distinguishes documents even if `doc_id` is null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64(F.col("text").isNull(), "text").alias("text_hash")
    )


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated values of a binary array and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. The inverse of `flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


@dataclass(frozen=True)
class WordSplitter:
    """Splits text into words on ASCII separators and lowercases A-Z. Null text produces no words."""

    separators: bytes

    def as_written(self, text: Column | str) -> Column:
        """Split a text column into an array of words, preserving case."""
        pattern = "[^" + "".join(f"\\x{code:02x}" for code in self.separators) + "]+"
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)

    def of(self, text: Column | str) -> Column:
        """Split a text column into an array of words, with A-Z lowercased."""
        return self.as_written(F.translate(text, ascii_uppercase, ascii_lowercase))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split a chunk of texts into a flat array of words and per-text offsets into it."""
        data, offsets = flatten_binary_array(texts)
        in_word = np.frombuffer(
            data.translate(bytes(c not in self.separators for c in range(256))), bool
        )
        after_boundary = np.append(True, ~in_word)
        after_boundary[offsets] = True
        is_word_start = in_word & after_boundary[:-1]
        word_bytes = data.translate(LOWERCASE_TABLE, self.separators)
        words = binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes)),
        )
        return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


WHITESPACE_SPLITTER = WordSplitter(b"\t\n\v\f\r ")
ALPHANUMERIC_SPLITTER = WordSplitter(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

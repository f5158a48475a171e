"""A quality classifier: a factorisation machine over hashed words, text structure and metadata.

The model is trained on a bounded sample of the labelled documents. Every document is then scored in
full, in time linear in its length and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.llm.tasks import map_texts, chunk_by_size
from tillhouse.llm.texts import (
    WHITESPACE_SPLITTER,
    WordSplitter,
    document_key,
    flatten_binary_array,
    list_array,
    get_parent_indices,
)

WORD_BUCKETS = 1 << 16
METADATA_BUCKETS = 1 << 10
FEATURES = "structure array<double>, buckets array<int>, values array<float>, metadata array<int>"

LINES = WordSplitter(b"\r\n")
# Byte classes whose relative frequencies are used as features. Each byte gets the first matching class.
BYTE_CLASSES = (
    *map(
        str.encode,
        (ascii_lowercase, ascii_uppercase, digits, " ", "\n", ".,", "!?", punctuation),
    ),
    bytes(range(128, 256)),
    bytes(range(128)),
)
_BYTE_CLASS_LOOKUP = bytes(
    [code in byte_class for byte_class in BYTE_CLASSES].index(True)
    for code in range(256)
)
NUM_STRUCTURE_FEATURES = len(BYTE_CLASSES) + 8


def _hash_words(
    splitter: WordSplitter, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key `row * WORD_BUCKETS + bucket` for each word in order, and the word count per row."""
    words, offsets = splitter.split(texts)
    encoded = words.dictionary_encode()
    buckets = (
        np.fromiter(map(crc32, encoded.dictionary.to_numpy(False)), np.int64)
        % WORD_BUCKETS
    )
    return get_parent_indices(offsets) * WORD_BUCKETS + buckets[
        encoded.indices.to_numpy()
    ], np.diff(offsets)


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_array(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    return np.array(
        [
            np.bincount(row, minlength=len(BYTE_CLASSES))
            for row in np.split(class_ids, offsets[1:-1])
        ]
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    """Extract each text's word buckets, their square-root term frequencies and its structure features.

    The structure features are the byte class frequencies, the text length, the mean word and line
    lengths, four measures of word repetition, and the fraction of distinct lines.
    """

    def sum_by_row(keys: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(keys // WORD_BUCKETS, weights, len(texts))

    (word_keys, n_words), (line_keys, n_lines) = _hash_words(
        WHITESPACE_SPLITTER, texts
    ), _hash_words(LINES, texts)
    distinct_keys, term_counts = np.unique(word_keys, return_counts=True)
    term_freqs = term_counts / n_words[distinct_keys // WORD_BUCKETS]
    class_counts = _count_byte_classes(texts)
    safe_n_words = np.maximum(n_words, 1)
    structure = np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(class_counts.sum(1, keepdims=True), 1)),
            np.log1p(n_words),
            np.log1p(class_counts.sum(1) / safe_n_words),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            sum_by_row(distinct_keys) / safe_n_words,
            np.log1p(sum_by_row(distinct_keys)) / np.log1p(safe_n_words),
            np.sqrt(
                sum_by_row(distinct_keys, term_freqs * (term_counts - 1)) / safe_n_words
            ),
            sum_by_row(word_keys[1:][np.diff(word_keys) == 0]) / safe_n_words,
            sum_by_row(np.unique(line_keys)) / np.maximum(n_lines, 1),
        ]
    )
    offsets = np.cumulative_sum(sum_by_row(distinct_keys), include_initial=True)
    columns = {
        "structure": list_array(
            structure.ravel(), np.arange(len(texts) + 1) * NUM_STRUCTURE_FEATURES
        ),
        "buckets": list_array((distinct_keys % WORD_BUCKETS).astype(np.int32), offsets),
        "values": list_array(np.sqrt(term_freqs, dtype=np.float32), offsets),
        "metadata": metadata.cast(pa.list_(pa.int32())),
    }
    return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Labelled documents are sampled in hash order, up to `max_rows` rows and `max_bytes` of text.
    Only their features are collected to the driver for training.
    """

    max_rows: int = 10_000
    max_bytes: int = 64 << 20
    rank: int = 8
    batch_rows: int = 32
    steps: int = 600
    rate: float = 0.5
    decay: float = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine with its structure feature scaling and metadata SQL expressions."""

    machine: FactorizationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: tuple[str, ...]

    def encode(self, features: pa.StructArray) -> SparseRows:
        """Encode features as sparse rows: word buckets first, then metadata buckets, then structure features."""
        structure, buckets, values, metadata = features.flatten()
        structure_matrix = (
            structure.flatten().to_numpy().reshape(-1, NUM_STRUCTURE_FEATURES)
        )
        scaled = np.arcsinh((structure_matrix - self.centre) / self.spread) / 2
        metadata_indices = WORD_BUCKETS + metadata.flatten().to_numpy()
        structure_indices = np.tile(
            WORD_BUCKETS + METADATA_BUCKETS + np.arange(NUM_STRUCTURE_FEATURES),
            len(features),
        )
        return SparseRows(
            len(features),
            np.concatenate(
                [
                    column.value_parent_indices()
                    for column in (buckets, metadata, structure)
                ]
            ),
            np.concatenate([buckets.flatten(), metadata_indices, structure_indices]),
            np.concatenate(
                [values.flatten(), np.ones(len(metadata_indices)), scaled.ravel()]
            ),
        )

    def score(self) -> Column:
        """Return a column with the probability, from 0 to 1, that each document is of good quality."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            partial(_predict_scores, broadcast_model),
            "double",
            "text",
            _metadata_buckets(self.metadata),
        )


def _predict_scores(model: Broadcast, texts: pa.Array, metadata: pa.Array) -> pa.Array:
    return pa.array(
        model.value.machine.probabilities(
            model.value.encode(_extract_features(texts, metadata))
        )
    )


def _metadata_buckets(expressions: Sequence[str]) -> Column:
    hashes = (F.xxhash64(F.lit(sql), F.expr(sql).cast("string")) for sql in expressions)
    return F.array(*(F.pmod(value, METADATA_BUCKETS) for value in hashes)).cast(
        "array<int>"
    )


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    config: TrainingConfig,
) -> pa.Table:
    """Collect the `features` and `label` of the sampled documents, sorted by their sampling hash `lot`."""
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    hashed_docs = documents.select(
        "doc_id",
        F.xxhash64(document_key()).alias("lot"),
        "text",
        _metadata_buckets(metadata).alias("tags"),
    )
    sizes = hashed_docs.select(
        "doc_id", "lot", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    candidates = (
        sizes.filter(F.col("bytes") <= config.max_bytes)
        .join(mean_labels, "doc_id")
        .distinct()
    )
    candidates = candidates.orderBy("lot").limit(config.max_rows)
    candidates = candidates.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy("lot"))
    )
    sampled = hashed_docs.join(
        F.broadcast(candidates.filter(F.col("so_far") <= config.max_bytes)),
        ["doc_id", "lot"],
    )
    deduplicated = sampled.groupBy("lot", "label").agg(
        *(F.min(name).alias(name) for name in ("text", "tags"))
    )
    features = map_texts(_extract_features, FEATURES, "text", F.col("tags"))
    return (
        deduplicated.select("lot", "label", features.alias("features"))
        .toArrow()
        .sort_by("lot")
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on `labels` (`doc_id`, `label`: 1 for good, 0 for bad).

    `metadata` lists SQL expressions over a document's columns, used as categorical features with null
    as its own category. Labels other than 0 and 1 and rows with a null id are ignored, multiple labels
    per id are averaged, and documents are deduplicated. With no labelled documents, every score is 0.5.
    """
    sample = _sample_training_data(documents, labels, metadata, config)
    machine = FactorizationMachine.untrained(
        WORD_BUCKETS + METADATA_BUCKETS + NUM_STRUCTURE_FEATURES, config.rank
    )
    if not sample.num_rows:
        return QualityModel(
            machine,
            np.zeros(NUM_STRUCTURE_FEATURES),
            np.ones(NUM_STRUCTURE_FEATURES),
            tuple(metadata),
        )
    features = sample["features"].combine_chunks()
    targets = sample["label"].to_numpy()
    structure_matrix = (
        features.field("structure")
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_STRUCTURE_FEATURES)
    )
    model = QualityModel(
        machine,
        structure_matrix.mean(0),
        structure_matrix.std(0) + 0.01,
        tuple(metadata),
    )
    batch_slices = chunk_by_size(np.ones(len(targets), int), config.batch_rows)
    batches = (
        (model.encode(features[batch_slice]), targets[batch_slice])
        for batch_slice in cycle(batch_slices)
    )
    machine.fit(batches, config.steps, config.rate, config.decay)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` column, replacing any existing column of that name.

    Null texts are scored as empty, and long texts are not truncated. Rows are scored independently, so
    null ids and duplicate rows are preserved and identical documents get the same score. Empty input
    produces empty output.
    """
    return documents.withColumn("score", model.score())


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose `score_quality` score is at least `threshold`, preserving all columns."""
    return documents.filter(model.score() >= threshold)

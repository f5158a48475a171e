"""Corpus operators with their production settings, each applied to a full table in a data directory.

The directory holds `documents`, `embeddings`, `pages`, `benchmark` and `labels`, each as `<name>.parquet`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.language import (
    extract_document_features,
    identify_languages,
    extract_page_features,
    train_language_model,
)
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.quality import QualityModel, score_quality, train_quality_model
from tillhouse.llm.segments import read_tokenizer
from tillhouse.llm.simhash import PivotSearch, find_near_duplicate_texts
from tillhouse.llm.token_counts import max_prefix_length, count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc import resolve_revisits, payload_digest, read_warc, write_warc
from tillhouse.operators.rows import union_all
from tillhouse.storage.files import join_path, literal_path
from tillhouse.storage.scratch import resolve_output_dir

log = logging.getLogger(__name__)

MIN_COSINE = 0.95
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
MIX_RECIPE = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SHINGLE_WORDS = 3
SIMHASH_SEARCH = PivotSearch(max_distance=2)
MIN_QUALITY = 0.5
QUALITY_METADATA = ("floor(log2(n_chars))",)
WINDOW_WORDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(literal_path(join_path(data_dir, f"{name}.parquet")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how many characters fit the token limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), read_tokenizer(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions and the labels of all its phrases and notices."""
    mentions_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return mentions_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def encode_and_verify(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, read them back, and return each document's offset, token count and checksum."""
    folder = resolve_output_dir(documents.sparkSession, output_dir)
    index_df = write_token_files(
        documents, folder, read_tokenizer(TRAINING_TOKENIZER), END_ID
    )
    log.info("wrote token files to %s", folder)
    return read_token_files(index_df, folder, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files for the corpus and return each document's offset, token count and checksum."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), output_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its word count in the mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX_RECIPE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint, near-duplicate cluster and link count."""
    clusters_df = find_near_duplicate_texts(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_SEARCH
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_held_out() -> Column:
    """Flag the third of the ids held out from training. A null id is unlabeled and never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on the directory's quality labels, excluding the held-out third."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    train_labels_df = labels_df.select("doc_id", F.col("quality").alias("label"))
    return train_quality_model(
        read_table(spark, data_dir, "documents"), train_labels_df, QUALITY_METADATA
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and predicted label."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a text model trained on the documents' `lang`."""
    documents, pages = (
        read_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    features_df = union_all(
        [extract_document_features(documents), extract_page_features(pages)]
    )
    return identify_languages(features_df, train_language_model(documents))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a WARC archive and read back each page's payload size, payload digest and record type."""
    folder = resolve_output_dir(spark, output_dir)
    records_df = read_warc(
        write_warc(read_table(spark, data_dir, "pages"), folder), folder
    )
    log.info("wrote an archive to %s", folder)
    payload_size = F.length("payload").cast("bigint")
    return resolve_revisits(
        records_df, payload_bytes=payload_size, payload_digest=payload_digest("payload")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and longest match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )

"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last returns input rows with all
columns preserved, regardless of column names. Null text is treated as empty, long text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.mixing import mix_documents
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.storage.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier.

    Rows are scored independently. If there are no training labels, all rows are kept.
    """
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_SEARCH)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text overlaps the benchmark, regardless of its ID."""
    return drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), queries.WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target size. Copies keep their ID."""
    return mix_documents(docs, queries.MIX_RECIPE)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files. Return each row's offset, length and checksum."""
    return queries.encode_and_verify(docs, output_dir)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
    ("token_id_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared storage.

    Token files are written to `output_dir`, which must be a new directory. It defaults to a new
    directory in shared storage.
    """
    scratch = Scratch(spark)
    docs = source_df = queries.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        stage_kwargs = {"output_dir": output_dir} if stage is write_token_ids else {}
        previous_df = docs
        docs = scratch.materialize(stage(spark, docs, sf_dir, **stage_kwargs))
        if previous_df is not source_df:
            scratch.release(previous_df)
    return docs

"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows, prose
from tests.llm.test_quality import make_sample_text
from tillhouse.operators.control import create_small_table
from tillhouse.storage.scratch import materialize

BENCHMARK_TEXT = prose(4000, 25)
HIGH_QUALITY_IDS = {n for n in range(300) if n % 4}


def write_test_data(spark, folder, rows):
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": create_small_table(
            spark,
            [(n, int(n in HIGH_QUALITY_IDS)) for n in range(300)],
            "doc_id bigint, quality int",
        ),
        "benchmark": create_small_table(
            spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    injected_rows = [
        (1001, make_sample_text(1), "b"),
        (1002, make_sample_text(2).replace(" ", "  ", 1), "a"),
        (1003, f"{prose(3000)} {BENCHMARK_TEXT}", "a"),
    ]
    rows = [
        *((n, make_sample_text(n), "ab"[n % 5 > 0]) for n in range(300)),
        *injected_rows,
        *make_edge_case_rows(300),
    ]
    return write_test_data(spark, tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = [
        {row.doc_id for row in df.filter("doc_id BETWEEN 0 AND 2000").collect()}
        for df in outputs
    ]
    assert ids_by_stage[1:5] == [
        HIGH_QUALITY_IDS | {1001, 1002, 1003},
        HIGH_QUALITY_IDS | {1003},
        HIGH_QUALITY_IDS,
        HIGH_QUALITY_IDS,
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:5])


def test_token_files_contain_mixed_documents_and_are_reproducible(
    spark, folder, outputs
):
    assert 1.4 < outputs[4].count() / outputs[3].count() < 1.6
    assert to_multiset(outputs[5].select("doc_id")) == to_multiset(
        outputs[4].select("doc_id")
    )
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(outputs[5])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_test_data(spark, tmp_path, [])).isEmpty()

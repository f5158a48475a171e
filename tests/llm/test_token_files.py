"""Round-trip tests for PFOR blocks and token files, using the tokenizer as the reference."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tests.llm.corpus import (
    generate_edge_case_texts,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tillhouse.llm.pfor import BLOCK_SIZE, HEADER_BYTES, pack_blocks, unpack_blocks
from tillhouse.llm.segments import load_tokenizer, read_tokenizer
from tillhouse.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


def expected_token_ids(definition, rows):
    encode = load_tokenizer(definition).encode
    return to_multiset(
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_blocks_round_trip(percentile):
    rng = np.random.default_rng(percentile)
    blocks_by_bit_width = [rng.integers(0, 2**bits, BLOCK_SIZE) for bits in range(33)]
    values = np.array([*blocks_by_bit_width, [2**32 - 1] * BLOCK_SIZE], np.uint32)
    values[::2, 5] = 2**32 - 1
    for blocks in (values, values[-1:]):
        data, sizes = pack_blocks(blocks, percentile)
        assert (unpack_blocks(data, np.cumsum(sizes) - sizes) == blocks).all()


def test_outliers_do_not_increase_block_bit_width():
    values = (50_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8)[None]
    values[0, [3, 77]] += 40_000
    assert pack_blocks(values)[1].tolist() == [
        HEADER_BYTES + 3 * BLOCK_SIZE // 8 + 2 * (1 + 2)
    ]


def test_documents_round_trip_in_id_order(spark, definition, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = str(tmp_path / "a folder")
    rows = [
        *enumerate([*generate_edge_case_texts(3000), *map(prose, range(50))]),
        *make_edge_case_rows(400_000),
    ]
    index = write_token_files(make_documents_df(spark, rows), output_dir, definition)
    actual = sorted(
        read_token_files(index, output_dir).toArrow().to_pylist(),
        key=lambda row: row["start"],
    )

    assert to_multiset(
        (row["doc_id"], tuple(row["token_ids"])) for row in actual
    ) == expected_token_ids(definition, rows)
    assert [row["doc_id"] for row in actual] == sorted(
        i for i, _ in rows if i is not None
    ) + [None] * 3
    assert [row["start"] for row in actual[1:]] == np.cumsum(
        [row["n_tokens"] for row in actual]
    )[:-1].tolist()
    assert len({row["file"] for row in actual}) > 3

    subset_df = read_token_files(
        index.filter("doc_id IN (7, 8, 3020)"), output_dir
    ).select("doc_id", "token_ids")
    assert dict(subset_df.collect()) == {
        r["doc_id"]: r["token_ids"] for r in actual if r["doc_id"] in (7, 8, 3020)
    }


def test_duplicate_rows_are_distributed_across_write_tasks(
    spark, definition, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_df = spark.range(0, 3000, numPartitions=12)
    docs_df = ids_df.selectExpr("IF(id % 3 = 0, id, NULL) AS doc_id", "'a' AS text")
    actual = read_token_files(
        write_token_files(docs_df, str(tmp_path), definition), str(tmp_path)
    ).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in actual
    ) == expected_token_ids(definition, docs_df.collect())
    assert sorted(row.start for row in actual) == list(range(0, 6000, 2))
    assert max(to_multiset((row.file,) for row in actual).values()) < 750


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(
    spark, definition, tmp_path
):
    config = json.loads(definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    rows = [(1, "One, two.\nThree"), (2, None)]
    index = write_token_files(
        make_documents_df(spark, rows), str(tmp_path), json.dumps(config)
    )
    actual = read_token_files(index, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in actual
    ) == expected_token_ids(json.dumps(config), rows)


def test_empty_input_writes_no_token_files_and_existing_output_is_rejected(
    spark, definition, tmp_path
):
    index = write_token_files(make_documents_df(spark, []), str(tmp_path), definition)
    assert read_token_files(index, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.pfor")
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(tmp_path), definition)

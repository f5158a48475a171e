"""The helpers that run inside tasks."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import alphanumeric_words, generate_edge_case_texts
from tillhouse.llm import segments
from tillhouse.llm.tasks import partition_file, chunk_by_size
from tillhouse.llm.texts import ALPHANUMERIC_SPLITTER, list_array


def test_slabs_keep_to_the_limit_and_leave_out_no_row():
    assert list(chunk_by_size(np.array([4, 6, 0, 25, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_words_are_split_text_by_text_in_any_part_of_an_array():
    texts = ["skipped", "ends", "begins", "", *generate_edge_case_texts(200), ""]
    words = list_array(*ALPHANUMERIC_SPLITTER.split(pa.array(texts, pa.binary())[1:]))
    assert words.to_pylist() == list(map(alphanumeric_words, texts[1:]))


def test_a_full_memo_forgets_segments_but_loses_none(monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 2000)
    tokenizer = segments.load_tokenizer(segments.read_tokenizer("byte_bpe_50k.json"))
    memo = segments.SegmentCache(tokenizer, lambda new: map(str.encode, new))
    texts = generate_edge_case_texts(300)
    for _ in range(2):
        assert memo(pa.array(texts, pa.binary()))[0] == "".join(texts).encode()


def test_a_failed_attempt_leaves_no_file_and_a_repeated_one_replaces_it(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )
    with pytest.raises(InterruptedError), partition_file(
        tmp_path.as_uri(), "part-{}"
    ) as (_, stream):
        stream.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("part-*"))
    for _ in range(2):
        with partition_file(tmp_path.as_uri(), "part-{}") as (name, stream):
            stream.write(b"whole")
    assert {path.name: path.read_bytes() for path in tmp_path.glob("part-*")} == {
        name: b"whole"
    }

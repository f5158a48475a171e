"""Round-trip and byte-level format conformance tests for WARC bundles. All pages are synthetic."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, prose, with_conflicting_columns
from tillhouse.llm import warc
from tillhouse.llm.warc import resolve_revisits, payload_digest, read_warc, write_warc
from tillhouse.operators.control import create_small_table

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 3\r\n\r\n\x00"
PAGE_ROWS = [
    *(
        (n, f"http://example.com/{n}", prose(n) if n % 3 else "a third of all pages")
        for n in range(90)
    ),
    (100, None, None),
    (101, "", ""),
    (102, "http://example.com/\r\nPage-ID: 5", WARC_LIKE_PAYLOAD),
    (None, "http://example.com/ü", WARC_LIKE_PAYLOAD),
    (None, None, "no id"),
    *[(103, "http://example.com/twice", "twice")] * 2,
    (103, "http://example.com/long", prose(1, 200_000)),
]


def archive(spark, rows, folder, **options):
    pages_df = with_conflicting_columns(
        create_small_table(spark, rows, "page_id bigint, url string, html string")
    )
    return write_warc(pages_df.repartition(3, "url"), str(folder), **options)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("archive"))


@pytest.fixture(scope="module")
def index(spark, folder):
    return archive(spark, PAGE_ROWS, folder, frame_bytes=4000)


def test_duplicate_payloads_become_revisits_of_highest_page_id(index, folder):
    resolved_df = resolve_revisits(
        read_warc(index, folder), digest=payload_digest("payload")
    )
    revisit_targets = {n: 87 for n in range(0, 87, 3)} | {90: 101, 93: 102, 95: 103}
    assert to_multiset(resolved_df) == to_multiset(
        (
            page_id,
            digest(html),
            "revisit" if n in revisit_targets else "response",
            revisit_targets.get(n),
        )
        for n, (page_id, _, html) in enumerate(PAGE_ROWS)
    )


def test_reads_single_record_by_id(index, folder):
    record_id = read_warc(index, folder).filter("page_id = 102").first().record_id
    (record,) = read_warc(
        index.filter(F.col("record_id") == record_id), folder
    ).collect()
    assert (record.url, record.payload) == (
        "http://example.com/%0D%0APage-ID: 5",
        WARC_LIKE_PAYLOAD.encode(),
    )
    assert index.select("record_id").distinct().count() == len(PAGE_ROWS)


def test_files_decompress_to_standard_warc_and_end_with_seek_table(index, folder):
    total_records = total_frames = 0
    for data in map(Path.read_bytes, Path(folder).glob("*.warc.zst")):
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        frame_count, _, magic = struct.unpack("<IBI", data[-9:])
        compressed_size, decompressed_size = map(
            sum, zip(*struct.iter_unpack("<II", data[-9 - 8 * frame_count : -9]))
        )
        assert (magic, decompressed_size) == (0x8F92EAB1, len(decompressed))
        assert struct.unpack_from("<II", data, compressed_size) == (
            0x184D2A5E,
            8 * frame_count + 9,
        )
        stream, total_frames = io.BytesIO(decompressed), total_frames + frame_count
        while version_line := stream.readline():
            headers = dict(
                line[:-2].split(b": ", 1) for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers[b"Content-Length"]))
            assert version_line == b"WARC/1.1\r\n" and block.startswith(
                b"HTTP/1.1 200 OK"
            )
            assert stream.read(4) == b"\r\n\r\n"
            total_records += 1
    assert total_records == len(PAGE_ROWS) and 10 < total_frames < total_records


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, "u", "abc"),
        (2, "u", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (4, "u", "abcd"),
    ]
    records_df = read_warc(
        archive(spark, rows, tmp_path, min_revisit_bytes=4), str(tmp_path)
    )
    targets_df = resolve_revisits(records_df).select("page_id", "refers_to")
    assert to_multiset(targets_df) == to_multiset(
        [(1, None), (2, None), (2, None), (3, 4), (4, None)]
    )


@pytest.mark.parametrize(("min_revisit_bytes", "responses"), [(0, 1), (100, 203)])
def test_duplicate_rows_get_distinct_records(
    spark, tmp_path, monkeypatch, min_revisit_bytes, responses
):
    monkeypatch.setattr(warc, "REPEATS_PER_BLOCK", 10)
    index = archive(
        spark,
        [(None, None, "same")] * 203,
        tmp_path,
        min_revisit_bytes=min_revisit_bytes,
    )
    records = read_warc(index, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == len(records) == 203
    assert sum(record.payload == b"same" for record in records) == responses
    assert (
        max(to_multiset(index.filter("file LIKE 'responses%'").select("file")).values())
        < 100
    )


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    assert resolve_revisits(
        read_warc(archive(spark, [], tmp_path), str(tmp_path))
    ).isEmpty()
    assert not list(tmp_path.glob("*.zst"))

"""Web pages as WARC 1.1 archives in seekable Zstandard bundles, with deduplicated payloads.

A folder holds `*.warc.zst` files and the Parquet table `index`, which is written last. Records are
serialized and parsed with Spark built-in functions; only framing and compression run in Python.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bundles import read_bundles, write_bundles
from tillhouse.llm.tasks import create_output_folder, utf8_bytes
from tillhouse.operators.joins import skew_lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.files import HadoopFileSystem, join_path, literal_path
from tillhouse.storage.scratch import Scratch, materialize

BLANK_LINE = "\r\n\r\n"
FALLBACK_TARGET_URI = "about:invalid"
REPEATS_PER_BLOCK = 4096
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

HeaderFields = dict[str, Column | str]


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, converted 40 bits at a time."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, SPARK_DIGITS, BASE32_DIGITS)


def _record_id(page: Column, repeat: Column) -> Column:
    """Build a name-based UUID from the page, its payload digest and its index among duplicate rows."""
    name_hash = F.md5(
        F.to_json(F.struct(page.alias("page"), "digest", repeat.alias("repeat")))
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(page: Column) -> Column:
    """Return the page's target URI, percent-encoding line breaks that would terminate the header."""
    url = F.coalesce(page["url"], F.lit(FALLBACK_TARGET_URI))
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _format_header(first_line: str, fields: HeaderFields) -> Column:
    """Serialize a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(BLANK_LINE)
    ).cast("binary")


def _build_records(
    rows: DataFrame,
    record_type: str,
    date: str,
    payload: Column,
    extra_fields: HeaderFields,
) -> DataFrame:
    """Add `record_id` and the serialized WARC `record` to each row."""
    page = F.col("page")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("bytes"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Page-ID": page["page_id"],
        **extra_fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields),
        http_header,
        payload,
        F.lit(BLANK_LINE.encode()),
    )
    return rows.withColumn("record_id", _record_id(page, F.col("repeat"))).withColumn(
        "record", record
    )


def _explode_captures(captures: DataFrame) -> DataFrame:
    """Explode each row `count` times with a zero-based `repeat` index, distributing blocks across tasks."""
    count = F.col("count")
    block_size = F.lit(REPEATS_PER_BLOCK)
    blocks = captures.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, block_size))
    )
    # Each block can explode into many rows, so these partitions must not be coalesced.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(captures.sparkSession), "digest", "page", "first"
    )
    last_index = F.least(F.col("first") + block_size, count) - 1
    return repartitioned.withColumn(
        "repeat", F.explode(F.sequence("first", last_index))
    ).drop("first", "count")


def _build_response_records(
    rows: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Build one response per distinct payload, or one per row for payloads under `min_revisit_bytes`."""
    is_small = F.col("bytes") < min_revisit_bytes
    payload = F.first("payload").alias("payload")
    responses = (
        rows.filter(~is_small)
        .groupBy("digest", "bytes")
        .agg(F.max("page").alias("page"), payload)
    )
    responses = responses.withColumn("repeat", F.lit(0))
    if min_revisit_bytes > 0:
        small_groups = rows.filter(is_small).groupBy("digest", "bytes", "page")
        responses = responses.unionByName(
            _explode_captures(small_groups.agg(payload, F.count("*").alias("count")))
        )
    return _build_records(responses, "response", date, F.col("payload"), {})


def _build_revisit_records(rows: DataFrame, date: str, scratch: Scratch) -> DataFrame:
    """Build a revisit record for each row not written as a response, distributed evenly across partitions."""
    captures = scratch.materialize(rows.groupBy("digest", "bytes", "page").count())
    payloads = captures.groupBy("digest").agg(
        F.max("page").alias("original"), F.sum("count").alias("copies")
    )
    duplicates = skew_lookup_join(
        captures, scratch.materialize(payloads.filter("copies > 1")), "digest", "copies"
    )
    revisits = _explode_captures(duplicates).filter("page != original OR repeat > 0")
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(F.col("original"), F.lit(0)),
        "WARC-Refers-To-Target-URI": _target_uri(F.col("original")),
        "WARC-Refers-To-Date": date,
    }
    return _build_records(
        revisits.repartition("digest", "page", "repeat"),
        "revisit",
        date,
        F.lit(b""),
        revisit_fields,
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new shared folder and return the index.

    Among rows with identical payloads of at least `min_revisit_bytes`, the one with the largest id
    becomes the response and the rest become revisits. Null ids sort lowest, ties go to the greatest
    URL, and only one of a set of duplicate rows is the response. Smaller payloads are always written
    as responses. Identical payloads are aggregated before the shuffle, so a page can have any number
    of duplicates.

    Null html is written as an empty payload, and an oversized payload gets a larger frame. A null id
    or URL round-trips as null. Other columns are ignored. Empty input produces an empty index and no
    WARC files.
    """
    spark = pages.sparkSession
    uri = create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        F.struct("page_id", "url").alias("page"), utf8_bytes("html").alias("payload")
    )
    rows = rows.withColumns(
        {"digest": payload_digest("payload"), "bytes": F.length("payload")}
    )
    with Scratch(spark) as scratch:
        responses = _build_response_records(rows, min_revisit_bytes, date)
        revisits = _build_revisit_records(
            rows.filter(F.col("bytes") >= min_revisit_bytes), date, scratch
        )
        index = write_bundles(
            responses, uri, "responses-{:06d}.warc.zst", frame_bytes, level
        )
        index = index.union(
            write_bundles(revisits, uri, "revisits-{:06d}.warc.zst", frame_bytes, level)
        )
        index.write.parquet(join_path(folder, "index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index: each record's `record_id`, `file`, `frame`, and in-frame `offset` and `length`."""
    return spark.read.parquet(literal_path(join_path(folder, "index")))


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given rows of an archive's index.

    Columns: `record_id`, `record_type`, `page_id`, `url`, `refers_to` (a record id), and `payload`,
    which is null for a revisit.
    """
    records = read_bundles(index, HadoopFileSystem(index.sparkSession).uri(folder))
    with_headers = records.withColumn(
        "heads", F.substring_index(F.col("record").cast("string"), BLANK_LINE, 2)
    )

    def extract_header(name: str) -> Column:
        return F.get(F.regexp_extract_all("heads", F.lit(f"\r\n{name}: ([^\r]*)")), 0)

    payload_offset = F.octet_length("heads") + len(BLANK_LINE)
    payload = F.substring(
        "record",
        payload_offset + 1,
        F.length("record") - payload_offset - len(BLANK_LINE),
    )
    return with_headers.select(
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("Page-ID").cast("bigint").alias("page_id"),
        F.nullif(extract_header("WARC-Target-URI"), F.lit(FALLBACK_TARGET_URI)).alias(
            "url"
        ),
        extract_header("WARC-Refers-To").alias("refers_to"),
        F.when(extract_header("WARC-Type") == "response", payload).alias("payload"),
    )


def resolve_revisits(records: DataFrame, **attributes: Column) -> DataFrame:
    """Return `page_id`, `record_type` and small payload `attributes` for each record of a complete archive.

    A revisit inherits the attributes of its response, with that response's page id as `refers_to`.
    """
    response_struct = F.struct(
        "page_id", *(expr.alias(name) for name, expr in attributes.items())
    ).alias("response")
    metadata = materialize(
        records.select(
            "record_id", "record_type", "page_id", "refers_to", response_struct
        )
    )
    responses = metadata.filter("record_type = 'response'")
    revisits = metadata.filter("record_type = 'revisit'").drop("response")
    targets = responses.select(F.col("record_id").alias("refers_to"), "response")
    targets = materialize(
        targets.join(revisits.groupBy("refers_to").count(), "refers_to")
    )
    resolved = skew_lookup_join(
        revisits, targets, "refers_to", uses="count", how="left"
    ).drop("count")
    return responses.unionByName(resolved).select(
        "page_id",
        *(F.col("response")[name].alias(name) for name in attributes),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response.page_id")).alias(
            "refers_to"
        ),
    )

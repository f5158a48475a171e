"""Tests for reading CSV files and parsing records. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from datetime import date, datetime

import pytest

from tests.shop import collect_sorted_rows
from tillhouse.functions.csv import NULL_TOKENS, Dialect
from tillhouse.operators.control import create_small_table
from tillhouse.sources.exports import FILES_SCHEMA, route_files
from tillhouse.sources.folders import CsvFiles, read_csv
from tillhouse.sources.records import parse_records, resolve_column_names
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import Scratch


def parse_test_records(spark, records, width=3, dialect=Dialect()):
    df = create_small_table(
        spark, enumerate(records), "row_no int, record_bytes binary"
    )
    rows = parse_records(df, width, dialect).orderBy("row_no").collect()
    return [row.reason or row.field_values for row in rows]


def read_raw_records(spark, path):
    source = CsvFiles(
        spark, [HadoopFileSystem(spark).entry(str(path))], None, Dialect()
    )
    with Scratch(spark) as scratch:
        return collect_sorted_rows(
            source.records([0], scratch), "row_no", "record_bytes"
        )


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    expected = {
        b'"a,b","say ""hi""","x\r\ny"': ["a,b", 'say "hi"', "x\r\ny"],
        b'5" nail, "b" ,c\\': ['5" nail', ' "b" ', "c\\"],
        b"short": ["short", None, None],
        b",,": [None, None, None],
        b' NULL,none,""""': [" NULL", "none", '"'],
        "#ñ,🎈,\0".encode(): ["#ñ", "🎈", "\0"],
    }
    assert parse_test_records(spark, expected) == list(expected.values())


def test_quoted_and_unquoted_null_tokens_parse_as_null(spark):
    records = [f'{token},"{token}"'.encode() for token in NULL_TOKENS]
    assert parse_test_records(spark, records, width=2) == [[None, None]] * len(
        NULL_TOKENS
    )


def test_malformed_record_gets_first_matching_rejection_reason(spark):
    expected = {
        b"": "blank",
        b'Se\xf1al,"open': "encoding",
        b"\xed\xa0\x80": "encoding",
        b'a,"open': "quoting",
        b'a,"open""': "quoting",
        b'"a"b,c,d,e': "quoting",
        b"a\rb": "quoting",
        b"a,b\n": "quoting",
        b"a,b,c,": "surplus_fields",
    }
    assert parse_test_records(spark, expected) == list(expected.values())


def test_parses_megabyte_field_with_quotes_and_newlines(spark):
    text = 'said "so",\n' * 100_000
    assert parse_test_records(
        spark, [('1,"' + text.replace('"', '""') + '"').encode()], width=2
    ) == [["1", text]]


@pytest.mark.parametrize(
    ("separator", "encoding"),
    [(";", "latin-1"), ("|", "cp1252"), ("\t", "iso-8859-15")],
)
def test_reads_custom_separators_and_encodings(spark, tmp_path, separator, encoding):
    name = "Peña, S.L." if encoding == "latin-1" else "Peña, 5 €"
    lines = [
        separator.join(row)
        for row in (["año", "fecha"], [name, "2026-03-29 02:30:00"], ["NA", "junk"])
    ]
    (tmp_path / "till.csv").write_bytes("\r\n".join(lines).encode(encoding))
    df = read_csv(
        spark,
        tmp_path / "till.csv",
        Dialect(separator, encoding),
        date_columns=["fecha"],
    )
    assert df.columns == ["row_no", "año", "fecha"]
    assert collect_sorted_rows(df) == [
        (2, name, datetime(2026, 3, 29, 2, 30)),
        (3, None, None),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"separator": '"'},
        {"separator": ";;"},
        {"encoding": "utf-16"},
        {"encoding": "unheard-of"},
    ],
)
def test_rejects_unsupported_dialects(options):
    with pytest.raises(ValueError):
        Dialect(**options)


@pytest.mark.parametrize("name", ["odd [1] name*.csv", "_hidden at 03:00 [1] 5%.csv"])
@pytest.mark.parametrize("split_bytes", [37, 400, 10**6])
def test_file_round_trips_regardless_of_split_boundaries(
    spark, configure, tmp_path, split_bytes, name
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    configure(
        {
            "spark.sql.files.maxPartitionNum": "8",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(split_bytes)
    fragments = ["\n", "\n", "\r\n", '"', ",", "x", "é "]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(1, 5))) for _ in "abc")
        for _ in range(150)
    ]
    rows[20:30] = [("\nx\n", "\n", "\n")] * 10
    rows[40] = ("a", "many\nlines\n" * 40, "c")
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b,b", "c"), *rows])
    path = tmp_path / name
    path.write_bytes(buffer.getvalue().encode("utf-8-sig"))
    df = read_csv(spark, path)
    assert df.columns == ["row_no", "a", "b,b", "c"]
    assert [row[1:] for row in collect_sorted_rows(df)] == rows


@pytest.mark.parametrize("split_bytes", [9, 10**6])
def test_truncated_record_does_not_consume_subsequent_records(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    records = [b'1,"cut off', b"2,plain", b"", b'3,"two\nlines"', b"4,Se\xf1al"]
    records += [b'5,"cut', b'6,"cut', b"7,end"]
    (tmp_path / "a.csv").write_bytes(b"\n".join([b"id,text", *records]))
    assert read_raw_records(spark, tmp_path / "a.csv") == list(
        zip([2, 3, 4, 5, 7, 8, 9, 10], records)
    )


@pytest.mark.parametrize("split_bytes", [150, 10**6])
def test_record_boundaries_match_sequential_parser_on_fuzzed_input(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    configure(
        {
            "spark.sql.files.maxPartitionNum": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    rng = random.Random(split_bytes)
    lines = ["".join(rng.choices('"",x', k=rng.randrange(5))) for _ in range(1500)]
    (tmp_path / "a.csv").write_text("".join(f"{line}\n" for line in ["header", *lines]))

    field_pattern = r'("([^"]|"")*"|(?!")[^,\n]*)'
    expected, pending = [], []

    def join_pending(*extra_lines):
        return "\n".join(line for _, line in [*pending, *extra_lines])

    def has_unclosed_quote(text):
        return re.fullmatch(rf'({field_pattern},)*"([^"]|"")*', text)

    for numbered_line in enumerate(lines, start=2):
        if pending and re.fullmatch(
            rf"{field_pattern}(,{field_pattern})*", join_pending(numbered_line)
        ):
            expected, pending = [
                *expected,
                (pending[0][0], join_pending(numbered_line)),
            ], []
        elif has_unclosed_quote(join_pending(numbered_line)):
            pending.append(numbered_line)
        elif has_unclosed_quote(numbered_line[1]):
            expected, pending = expected + pending, [numbered_line]
        else:
            expected, pending = [*expected, *pending, numbered_line], []
    assert read_raw_records(spark, tmp_path / "a.csv") == [
        (row_no, text.encode()) for row_no, text in expected + pending
    ]


@pytest.mark.parametrize("split_bytes", [7, 10**6])
def test_preserves_duplicate_blank_and_unterminated_records(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    multiline = b'1,"over\n\nseveral\nsplits"'
    records = [
        multiline,
        multiline,
        b"",
        b",",
        b'2,"cut',
        b"plain",
        b"plain",
        multiline,
        b',"never',
        b"",
        b"closed",
    ]
    (tmp_path / "a.csv").write_bytes(b"\n".join([b"id,text", *records]))
    start_lines = [2, 6, 10, 11, 12, 13, 14, 15, 19, 20, 21]
    assert read_raw_records(spark, tmp_path / "a.csv") == list(
        zip(start_lines, records)
    )


def test_record_framing_scans_materialized_lines_once(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    scan_row_counts = []
    original_materialize = Scratch.materialize

    def materialize_with_metrics(scratch, df):
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if "parquet" in leaf.nodeName():
                scan_row_counts.append(leaf.metrics().apply("numOutputRows").value())
        return original_materialize(scratch, df)

    monkeypatch.setattr(Scratch, "materialize", materialize_with_metrics)
    text = "id,text\n" + ('1,"two\nlines"\n' + "2,plain\n" * 99) * 2000
    (tmp_path / "a.csv").write_text(text)
    source = CsvFiles(
        spark, [HadoopFileSystem(spark).entry(str(tmp_path / "a.csv"))], None, Dialect()
    )
    with Scratch(spark) as scratch:
        assert source.records([0], scratch).count() == 200_000
    assert 0 < sum(scan_row_counts) < 1.5 * text.count("\n")


def test_quoted_field_can_span_any_number_of_lines(spark, tmp_path):
    text = "\n" * 1_000_010
    (tmp_path / "a.csv").write_text(f'id,text\n1,"{text}"\n2,b\n')
    assert collect_sorted_rows(read_csv(spark, tmp_path / "a.csv")) == [
        (2, "1", text),
        (1_000_013, "2", "b"),
    ]


@pytest.mark.parametrize(
    ("header", "names"),
    [
        ('id,"my\r\nnote, ""x"""', ["id", 'my\r\nnote, "x"']),
        ('"NULL",NA', ["NULL", "NA"]),
        ('"id,note', ['"id', "note"]),
        ("x" * (1 << 20) + ",note", ["x" * (1 << 20), "note"]),
    ],
    ids=["several lines", "null tokens", "badly quoted", "over a megabyte"],
)
def test_header_is_fully_parsed_and_excluded_from_data(spark, tmp_path, header, names):
    (tmp_path / "a.csv").write_bytes(f"{header}\r\n1,a\r\n".encode())
    df = read_csv(spark, tmp_path / "a.csv").drop("row_no")
    assert (df.columns, df.collect()) == (names, [("1", "a")])


def test_malformed_records_are_logged_or_passed_to_callback(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_bytes(b"id\n1\n2,3\n4,5\n")
    assert read_csv(spark, tmp_path / "a.csv").count() == 1
    assert "left out 2 records (surplus_fields), the first on line 3" in caplog.text
    malformed_rows = []
    read_csv(
        spark,
        tmp_path / "a.csv",
        on_damage=lambda df: malformed_rows.extend(collect_sorted_rows(df)),
    )
    assert malformed_rows == [
        (3, "surplus_fields", b"2,3"),
        (4, "surplus_fields", b"4,5"),
    ]


def test_file_with_cr_line_endings_is_not_treated_as_header_only(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,text\r1,a\r2,b")
    assert read_raw_records(spark, tmp_path / "a.csv") == [(1, b"id,text\r1,a\r2,b")]


def test_reads_export_split_across_part_files(spark, tmp_path):
    part_files = {
        "part-0": b'id,text\n1,"across\n',
        "part-1": b"",
        "part-2": b'pieces"\n2,b\n',
        "_SUCCESS": b"x",
    }
    for name, content in part_files.items():
        (tmp_path / name).write_bytes(content)
    assert read_raw_records(spark, tmp_path) == [
        (2, b'1,"across\npieces"'),
        (4, b"2,b"),
    ]


def test_files_are_routed_by_name_and_last_file_supersedes_earlier_ones(spark):
    expected = [
        ("ORDER_ITEMS.CSV", None, "not_csv"),
        ("X_ORDER_ITEMS_01.csv", "order_items", "superseded"),
        ("coupons.csv", None, "unknown"),
        ("order_itemmeta_and_order_items.csv", "order_items", "ingested"),
        ("order_with_staff_assignment.csv", "orders_with_staff_assignment", "ingested"),
        ("post_with_hours.csv", "post_with_hours", "superseded"),
        ("posts_with_hours.csv", "post_with_hours", "empty"),
    ]
    files = [
        (file_id, date(2026, 3, 2), name, None if status == "empty" else ["a"])
        for file_id, (name, _, status) in enumerate(expected)
    ]
    routed_df = route_files(create_small_table(spark, files, FILES_SCHEMA))
    assert collect_sorted_rows(routed_df, "file_name", "dataset", "status") == expected


def test_ambiguous_column_names_get_positional_suffix():
    header = ["Order_ID", "order_id", "order_id", "row_no", "", "note", "NOTE", "a.b"]
    expected = [
        "Order_ID_1",
        "order_id",
        "order_id_3",
        "row_no_4",
        "_5",
        "note",
        "NOTE_7",
        "a.b",
    ]
    assert resolve_column_names(header, "order_items") == expected

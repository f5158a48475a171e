"""Tests for the column expressions, using synthetic edge-case values."""

from __future__ import annotations

import random
import re
import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.shop import evaluate_expression
from tillhouse.functions import times
from tillhouse.functions.numbers import to_integer, to_money
from tillhouse.functions.text import clean_text, split_item_name, title_case


def assert_expression_results(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_clean_text_normalizes_all_unicode_whitespace(spark):
    spaces = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()]
    expected = {f"{space}a{space}{space}b{space}": "a b" for space in spaces}
    assert_expression_results(
        spark, clean_text("text"), expected | {None: None, " \t": "", "a​b": "a​b"}
    )


def test_title_case_capitalizes_after_any_non_letter(spark):
    texts = [
        "ana-maría o'neil",
        "3pk x",
        "ñarei-tal d'ORV 24h",
        "",
        "  ",
        "ΟΔΟΣ ΈΝΑ",
        "ǆem",
        "中a文b",
    ]
    assert_expression_results(
        spark, title_case("text"), {text: text.title() for text in texts} | {None: None}
    )


def test_split_item_name_splits_from_the_right_and_pads_with_nulls(spark):
    expected = {
        "Mug": ["Mug", None, None],
        "Cap - Red": ["Cap", "Red", None],
        "T-Shirt -  Red  - M ": ["T-Shirt", "Red", "M"],
        "Pro - Boot - Tan - 42": ["Pro - Boot", "Tan", "42"],
        "a - - b": ["a -", "b", None],
        "Cap - Red – M": ["Cap - Red – M", None, None],
        "🎈 -  - ": ["🎈", "", ""],
        "": ["", None, None],
        None: [None, None, None],
    }
    assert_expression_results(spark, F.array(*split_item_name("text")), expected)


def test_to_integer_accepts_only_whole_numbers_within_64_bits(spark, either_ansi_mode):
    valid = {
        "3": 3,
        " +3.0\n": 3,
        "3.": 3,
        "-0": 0,
        "1e2": 100,
        "1.5E1": 15,
        "250e-1": 25,
        "0e999": 0,
    }
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), "0" * 50 + "7": 7}
    invalid = [
        "2.5",
        "1,0",
        "",
        ".",
        "abc",
        "1 2",
        "\x013",
        "٣",
        "0x1F",
        "1e",
        "3d",
        str(2**63),
        None,
    ]
    precision_cases = [
        "1e-30",
        "3." + "0" * 40 + "1",
        "0." + "9" * 40,
        "1e-99999999999",
        "1e99999999999",
    ]
    slow_to_expand = ["1e-99999999", "1e99999999", "1e2147483647"]
    assert_expression_results(
        spark,
        to_integer("text"),
        valid | boundaries | dict.fromkeys(invalid + precision_cases + slow_to_expand),
    )


def test_to_money_uses_decimal_comma_and_ignores_dots(spark, either_ansi_mode):
    amounts = {
        "1.234,56": "1234.56",
        " -5,5\t": "-5.5",
        "19.95": "1995",
        ",5": "0.5",
        "1,5e2": "150",
        "0,00005": "0.0001",
        "-0,00005": "-0.0001",
        "1e-99999999": "0",
        "99999999999999,9999": "99999999999999.9999",
    }
    invalid = [
        "1,2,3",
        "9,95 €",
        "inf",
        "nan",
        "",
        ".",
        "1 000",
        "1e14",
        "99999999999999,99995",
        None,
    ]
    invalid += ["1e99999999", "1e2147483647"]
    expected = {
        text: Decimal(amount) for text, amount in amounts.items()
    } | dict.fromkeys(invalid)
    assert_expression_results(spark, to_money("text"), expected)


def random_texts(tokens, longest, count=5000):
    rng = random.Random(longest)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, longest))) for _ in range(count)
    }


def test_numeric_parsing_matches_python_decimal_on_random_input(spark):
    def parse_decimal(text):
        return (
            Decimal(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            else None
        )

    def parse_integer(text):
        value = parse_decimal(text.strip())
        return (
            int(value)
            if value is not None and -(2**63) <= value < 2**63 and value == int(value)
            else None
        )

    def parse_money(text):
        value = parse_decimal(text.strip().replace(".", "").replace(",", "."))
        in_range = value is not None and value.copy_abs() < Decimal(
            "99999999999999.99995"
        )
        return value.quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None

    texts = random_texts([*"0001559..,,-+eE  ", "99999"], longest=7)
    expression = F.struct(to_integer("text"), to_money("text"))
    assert_expression_results(
        spark,
        expression,
        {text: (parse_integer(text), parse_money(text)) for text in texts},
    )


def test_text_functions_match_python_on_random_input(spark):
    def split_name(text):
        parts = [" ".join(part.split()) for part in text.rsplit(" - ", 2)]
        return [*parts, None, None][:3]

    texts = random_texts([*"aB-'3Ñé🎈  \t\n  ", " - ", " - ", "Ab"], longest=9)
    expression = F.struct(
        clean_text("text"), title_case("text"), F.array(*split_item_name("text"))
    )
    assert_expression_results(
        spark,
        expression,
        {
            text: (" ".join(text.split()), text.title(), split_name(text))
            for text in texts
        },
    )


def test_to_money_accepts_explicit_decimal_point_and_rejects_unsupported_marks(spark):
    assert_expression_results(
        spark,
        to_money("text", "."),
        {"19.95": Decimal("19.95"), "1,234.5": Decimal("1234.5")},
    )
    with pytest.raises(ValueError, match="decimal_mark"):
        to_money("text", ";")


def test_to_time_parses_strictly_and_ignores_dst(spark, either_ansi_mode):
    valid = {
        "2026-03-02": datetime(2026, 3, 2),
        " 2026-03-29 \t02:30:00\n": datetime(2026, 3, 29, 2, 30),
        "1678-01-01T00:00:00": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    out_of_range = [
        "0000-00-00 00:00:00",
        "2026-02-30",
        "2026-03-02 24:00:00",
        "2026-03-02 10:00:60",
    ]
    malformed = [
        "2026-3-2",
        "2026-03-02 10:00",
        "2026-03-02 10:00:00Z",
        "2026-03-02 10:00:00.5",
        "now",
        None,
    ]
    assert_expression_results(
        spark, times.to_time("text"), valid | dict.fromkeys(out_of_range + malformed)
    )


def test_to_time_parses_exactly_the_supported_year_range(spark):
    years = range(1600, 2400)
    parsed = evaluate_expression(
        spark, F.year(times.to_time("text")), [f"{year}-06-01" for year in years]
    )
    assert [year for year in parsed if year] == list(
        range(times.FIRST_YEAR, times.LAST_YEAR + 1)
    )


def test_to_time_accepts_custom_format(spark):
    expected = {"29/03/2026 02:30": datetime(2026, 3, 29, 2, 30)}
    invalid = ["31/02/2026 10:00", "2026-03-02", "01/01/1500 10:00"]
    assert_expression_results(
        spark,
        times.to_time("text", "dd/MM/yyyy HH:mm"),
        expected | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize("zone", ["Europe/Madrid", "America/Sao_Paulo", "Pacific/Apia"])
def test_calendar_attributes_do_not_depend_on_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamp = times.to_time("text")
    extractors = [
        times.hour_key,
        times.month_name,
        times.weekday_name,
        times.is_weekend,
    ]
    # Each time zone skips one of these local times during a clock change.
    expected = {
        "2026-03-29 02:30:00": (2026032902, "March", "Sunday", True),
        "2017-10-15 00:30:00": (2017101500, "October", "Sunday", True),
        "2011-12-30 12:00:00": (2011123012, "December", "Friday", False),
        "2261-12-31 23:00:00": (2261123123, "December", "Tuesday", False),
        None: (None, None, None, None),
    }
    assert_expression_results(
        spark, F.struct(*(extract(timestamp) for extract in extractors)), expected
    )


def test_seconds_between_ignores_dst(spark):
    midnight = times.to_time(F.lit("2026-03-29"))
    assert_expression_results(
        spark,
        times.seconds_between(midnight, times.to_time("text")),
        {"2026-03-30": 86400},
    )


def test_hour_bucket_boundaries(spark):
    buckets_by_hour = {
        5: "night",
        6: "morning",
        12: "morning",
        13: "afternoon",
        19: "afternoon",
        20: "night",
    }
    expected = {
        f"2026-03-02 {hour:02}:59:59": bucket
        for hour, bucket in buckets_by_hour.items()
    }
    assert_expression_results(
        spark, times.hour_bucket(times.to_time("text")), expected | {None: None}
    )


def test_weeks_start_on_monday_before_and_after_unix_epoch(spark):
    days = [
        "1969-12-21",
        "1969-12-22",
        "1969-12-28",
        "1969-12-29",
        "1970-01-04",
        "1970-01-05",
    ]
    weeks = evaluate_expression(
        spark, times.period_number(F.to_date("text"), "week"), days
    )
    assert [week - weeks[0] for week in weeks] == [0, 1, 1, 2, 2, 3]

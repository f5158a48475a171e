"""Column expressions for cleaning free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column, built_once

# Unicode whitespace, including non-breaking spaces and the separators U+001C to U+001F.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WHITESPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x10000))))
CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"
# Delimiter between an item's name, colour and size in the source data.
NAME_SEPARATOR = " - "

_NO_SPECIAL_SPACE_PATTERN = r"\A(?:[ -~]+|[^\x00-\xa0\p{Z}])*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARACTERS))


def _has_normalized_whitespace(text: Column) -> Column:
    """Check whether all whitespace is single ASCII spaces, at a third of the cost of collapsing it."""
    return text.rlike(_NO_SPECIAL_SPACE_PATTERN) & ~text.contains("  ")


def _normalize_whitespace(text: Column, is_normalized: Column) -> Column:
    return F.trim(
        F.when(is_normalized, text).otherwise(
            F.regexp_replace(text, WHITESPACE_PATTERN + "+", " ")
        )
    )


@built_once
def clean_text(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to one space and trim both ends, preserving nulls."""
    text = as_column(text)
    return _normalize_whitespace(text, _has_normalized_whitespace(text))


@built_once
def title_case(text: ColumnOrName) -> Column:
    """Capitalise each run of letters, so `ana-maría o'neil` becomes `Ana-María O'Neil`.

    `initcap` alone starts a word only after a space, so it is applied run by run.
    """
    text = as_column(text)
    tokens = F.regexp_extract_all(
        text, F.lit(f"[{CASED_LETTERS}]+|[^{CASED_LETTERS}]+"), 0
    )
    title_cased = F.transform(
        tokens,
        lambda token: F.when(
            token.rlike(f"^[{CASED_LETTERS}]"), F.initcap(token)
        ).otherwise(token),
    )
    is_title_case = text.rlike(r"\A[A-Z][a-z]*(?:[ -@]+[A-Z][a-z]*)*+\z")
    return F.when(is_title_case, text).otherwise(F.array_join(title_cased, ""))


def _split_on_last_separator(text: Column) -> tuple[Column, Column]:
    """Split on the last separator into (prefix, suffix). With no separator, the suffix is the whole text."""
    suffix = F.substring_index(text, NAME_SEPARATOR, -1)
    return (
        F.substring(text, 1, F.length(text) - F.length(suffix) - len(NAME_SEPARATOR)),
        suffix,
    )


@built_once
def split_item_name(text: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split `Name - Colour - Size` into three cleaned parts, with null for missing parts.

    Splits from the right because the name itself may contain the separator.
    """
    text = as_column(text)
    rest, last = _split_on_last_separator(text)
    first, middle = _split_on_last_separator(rest)
    has_color = text.contains(NAME_SEPARATOR)
    has_size = rest.contains(NAME_SEPARATOR)
    is_normalized = _has_normalized_whitespace(text)
    return (
        _normalize_whitespace(
            F.when(has_size, first).when(has_color, rest).otherwise(text), is_normalized
        ),
        _normalize_whitespace(
            F.when(has_size, middle).when(has_color, last), is_normalized
        ),
        F.when(has_size, _normalize_whitespace(last, is_normalized)),
    )

"""CSV dialects, and expressions that decode a record and split it into fields.

Spark's CSV reader silently repairs invalid quoting and bytes, and supports only one null token.
Malformed records must be quarantined with a reason instead, so fields are parsed with regexes.
All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long input.
"""

from __future__ import annotations

import codecs
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column, built_once

# Field values parsed as null, whether quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "Null",
    "n/a",
    "nan",
    "null",
)
BYTE_ORDER_MARK = "\ufeff"
# The contents of a quoted field: anything except an unescaped quote.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'

_ALL_BYTES = bytes(range(256))


@dataclass(frozen=True)
class Dialect:
    """An export's field separator and encoding (UTF-8 or a single-byte extension of ASCII)."""

    separator: str = ","
    encoding: str = "utf-8"

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or not self.separator.isascii()
            or self.separator in '"\r\n'
        ):
            raise ValueError(f"cannot separate fields by {self.separator!r}")
        try:
            is_supported = self.is_utf8 or self._extends_ascii_bytewise()
        except LookupError:
            is_supported = False
        if not is_supported:
            raise ValueError(
                f"{self.encoding} is neither UTF-8 nor a one-byte extension of ASCII"
            )

    def _extends_ascii_bytewise(self) -> bool:
        charset = _ALL_BYTES.decode(self.encoding, "replace")
        return len(charset) == 256 and charset[:128] == _ALL_BYTES[:128].decode("ascii")

    @property
    def is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name in ("utf-8", "utf-8-sig")

    @property
    def separator_pattern(self) -> str:
        return re.escape(self.separator)

    @property
    def field_pattern(self) -> str:
        """Regex for one field. Only a leading quote starts quoting, and backslashes are literal."""
        return rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^{self.separator_pattern}\r\n]*+)'

    @property
    def record_pattern(self) -> str:
        """Regex for a record with valid quoting."""
        return (
            rf"{self.field_pattern}(?:{self.separator_pattern}{self.field_pattern})*+"
        )

    @property
    def open_record_pattern(self) -> str:
        """Regex for a partial record that ends inside a quoted field."""
        return (
            rf'(?:{self.field_pattern}{self.separator_pattern})*+"{QUOTED_TEXT_PATTERN}'
        )


def decode_record(raw: ColumnOrName, dialect: Dialect) -> Column:
    """Decode a record's bytes. Return null if the dialect is UTF-8 and the bytes are invalid."""
    if dialect.is_utf8:
        return F.try_validate_utf8(as_column(raw).cast("string"))
    # Spark supports few charsets, so decode as ISO-8859-1 and translate the characters that differ.
    latin1_chars = _ALL_BYTES.decode("latin-1")
    target_chars = _ALL_BYTES.decode(dialect.encoding, "replace")
    char_map = {old: new for old, new in zip(latin1_chars, target_chars) if old != new}
    text = F.decode(raw, "ISO-8859-1")
    return (
        F.translate(text, "".join(char_map), "".join(char_map.values()))
        if char_map
        else text
    )


@built_once
def split_fields(record: ColumnOrName, dialect: Dialect) -> Column:
    """Split a record into fields, preserving quotes and stopping at the first quoting error."""
    record = as_column(record)
    separator = dialect.separator_pattern
    matched = F.regexp_extract_all(
        F.concat(F.lit(dialect.separator), record),
        F.lit(rf"\G{separator}({dialect.field_pattern})"),
        1,
    )
    needs_matching = (
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    return F.when(needs_matching, matched).otherwise(F.split(record, separator))


def has_valid_quoting(
    record: ColumnOrName, fields: ColumnOrName, dialect: Dialect
) -> Column:
    """Check whether `split_fields` consumed the entire record.

    This holds when every quoted field ends at its closing quote and all line breaks are quoted.
    """
    return F.octet_length(F.concat_ws(dialect.separator, fields)) == F.octet_length(
        record
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(field: Column) -> Column:
    is_null_token = field.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))
    return F.when(~is_null_token, _unquote(field))


@built_once
def header_names(header: ColumnOrName, dialect: Dialect) -> Column:
    """Parse a header into unquoted, non-null names. If its quoting is invalid, split on every separator."""
    fields = split_fields(header, dialect)
    names = F.when(
        has_valid_quoting(header, fields, dialect), F.transform(fields, _unquote)
    )
    return names.otherwise(F.split(header, dialect.separator_pattern))


@built_once
def field_values(fields: ColumnOrName) -> Column:
    """Unquote each field and convert null tokens to null, without any other cleaning."""
    return F.transform(fields, _parse_field)

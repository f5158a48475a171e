"""Integer and money parsers, and arithmetic helpers shared by reports.

Invalid input returns null regardless of ANSI mode. Nearly all values are plain digits, so both
parsers try a cheap regex as a fast path before the general fallback. The fallback is kept short
because the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column, built_once
from tillhouse.functions.text import clean_text, strip

# Use an exact decimal type so that sums do not depend on how the rows are partitioned.
MONEY_TYPE = "decimal(18,4)"
# Maps each decimal mark to its thousands separator.
THOUSANDS_SEPARATORS = {",": ".", ".": ","}
ZERO_TOLERANCE = 1e-9

_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ZERO_PATTERN = r"[+-]?[0.]++(?:[eE]|\z)"
_HUGE_EXPONENT_PATTERN = r"0*+[0-9]{5}"
# Spark's `try_cast` rejects `0e999`, takes minutes on `1e-99999999` and throws on `1e2147483647`.
_CASTABLE_PATTERN = (
    rf"\A(?!{_ZERO_PATTERN}|.*[eE][+-]?{_HUGE_EXPONENT_PATTERN}){_NUMBER_PATTERN}"
)


@built_once
def to_integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer: `3.0` becomes 3, `1e1` becomes 10 and `2.5` becomes null."""
    text = as_column(text)
    number = strip(text)
    rounded = number.try_cast("decimal(19,0)")
    # A number is an integer if rounding preserves all of its significant digits.
    significant_digits = F.btrim(
        F.regexp_replace(text, r"(?s)[eE].*|[^0-9]", ""), F.lit("0")
    )
    is_integer = significant_digits == F.btrim(rounded.cast("string"), F.lit("-0"))
    return (
        F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("long"))
        .when(number.rlike(_CASTABLE_PATTERN) & is_integer, rounded.try_cast("long"))
        .when(number.rlike(rf"\A(?={_ZERO_PATTERN}){_NUMBER_PATTERN}"), 0)
    )


@built_once
def to_money(text: ColumnOrName, decimal_mark: str = ",") -> Column:
    """Parse a monetary amount, rounded to four decimal places: `1.234,5` becomes 1234.5.

    The other mark is always a thousands separator, so by default `19.95` becomes 1995. The format
    is never inferred per value: pass `decimal_mark="."` for exports that use decimal points.
    """
    if decimal_mark not in THOUSANDS_SEPARATORS:
        raise ValueError(f"decimal_mark must be ',' or '.', not {decimal_mark!r}")
    text = as_column(text)
    mark = F.lit(decimal_mark)
    point = F.lit(".")
    is_plain = text.rlike(rf"\A(?>-?[0-9]+\{decimal_mark}?[0-9]*)\z")
    number = F.replace(
        F.replace(strip(text), F.lit(THOUSANDS_SEPARATORS[decimal_mark])), mark, point
    )
    return (
        F.when(is_plain, F.replace(text, mark, point).try_cast(MONEY_TYPE))
        .when(number.rlike(_CASTABLE_PATTERN), number.try_cast(MONEY_TYPE))
        .when(
            number.rlike(
                rf"\A(?={_ZERO_PATTERN}|.*[eE]-{_HUGE_EXPONENT_PATTERN}){_NUMBER_PATTERN}"
            ),
            0,
        )
    )


def has_wrong_decimal_mark(text: ColumnOrName, decimal_mark: str = ",") -> Column:
    """Check for a thousands separator before an amount's last one or two digits, as in `19.95`."""
    return clean_text(text).rlike(
        rf"\A[+-]?[0-9]+\{THOUSANDS_SEPARATORS[decimal_mark]}[0-9]{{1,2}}\z"
    )


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a group's values, optionally filtered by `where`. Return 0 if there are none."""
    filtered = value if where is None else F.when(where, as_column(value))
    return F.coalesce(F.sum(filtered), F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding. Return null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def quantize_unit_price(
    amount_col: str, quantity_col: str, steps_per_unit: int
) -> Column:
    """Convert a positive unit price to integer steps of `1 / steps_per_unit`, with exact half-up rounding."""
    return F.expr(f"({amount_col} * {2 * steps_per_unit} div {quantity_col} + 1) div 2")


def null_safe_add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two values, ignoring nulls. Return null only if both are null."""
    return F.coalesce(as_column(left) + as_column(right), left, right)


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 so that floating-point error is not mistaken for a trend."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)

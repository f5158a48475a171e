"""Wall-clock timestamp parsing and calendar attributes.

Export timestamps have no time zone, so they are `timestamp_ntz` throughout. `date_format`,
`date_trunc` and `unix_timestamp` would convert them through the session time zone and shift them
at daylight saving time (DST) transitions, so these functions use arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column, built_once
from tillhouse.functions.text import WHITESPACE_PATTERN, clean_text

# Valid year range. It also limits any table with one row per day to about 213,000 rows.
FIRST_YEAR, LAST_YEAR = 1678, 2261
# Inclusive hour ranges of the time-of-day buckets; all other hours are night.
MORNING_HOURS, AFTERNOON_HOURS = (6, 12), (13, 19)
MONTH_NAMES = "January February March April May June July August September October November December"
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
SATURDAY = 5

_DATE_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_PADDED_TIMESTAMP_PATTERN = rf"\A{WHITESPACE_PATTERN}*+({_DATE_PATTERN})(?:(?:T|{WHITESPACE_PATTERN}++)({_TIME_PATTERN}))?{WHITESPACE_PATTERN}*+\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


@built_once
def to_time(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse `YYYY-MM-DD` with an optional `HH:MM:SS`. Return null for malformed or invalid dates.

    Other formats are never inferred: specify them with a Spark `pattern` such as `dd/MM/yyyy HH:mm`.
    """
    text = as_column(text)
    if pattern is None:
        fast_path = F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), text)
        normalized = fast_path.when(
            text.rlike(_PADDED_TIMESTAMP_PATTERN),
            F.regexp_replace(text, _PADDED_TIMESTAMP_PATTERN, "$1 $2"),
        )
        return normalized.try_cast("timestamp_ntz")
    utc_timestamp = F.try_to_timestamp(
        F.concat(clean_text(text), F.lit(" Z")), F.lit(pattern + " X")
    )
    timestamp = _epoch() + F.make_dt_interval(
        secs=F.unix_seconds(utc_timestamp).try_cast("decimal(18,6)")
    )
    return F.when(F.year(timestamp).between(FIRST_YEAR, LAST_YEAR), timestamp)


def build_hour_key(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Build an integer `YYYYMMDDHH` key from a date and an hour of the day."""
    date_key = F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)
    return date_key.cast("long") * 100 + as_column(hour)


def hour_key(time: ColumnOrName) -> Column:
    """Return a timestamp's `YYYYMMDDHH` join key for the time dimension."""
    return build_hour_key(time, F.hour(time))


def hour_bucket(time: ColumnOrName) -> Column:
    """Bucket a timestamp into morning, afternoon or night."""
    hour = F.hour(time)
    return (
        F.when(hour.between(*MORNING_HOURS), "morning")
        .when(hour.between(*AFTERNOON_HOURS), "afternoon")
        .when(hour.isNotNull(), "night")
    )


def month_name(day: ColumnOrName) -> Column:
    """Return the full English month name."""
    return F.get(F.split(F.lit(MONTH_NAMES), " "), F.month(day) - 1)


def weekday_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return F.get(F.split(F.lit(WEEKDAY_NAMES), " "), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= SATURDAY


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from `start` to `end`, treating every day as 24 hours."""
    return (as_column(end) - as_column(start)).cast("long")


def time_slot_index(time: ColumnOrName, window_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return F.floor(seconds_between(_epoch(), time) / window_seconds)


def period_number(day: ColumnOrName, grain: str) -> Column:
    """Return a consecutive index for the date's day, week (Monday to Sunday) or month."""
    if grain == "day":
        return F.unix_date(day).cast("long")
    if grain == "week":
        return F.floor(F.unix_date(F.trunc(day, "week")) / 7)
    if grain == "month":
        return (F.year(day) * 12 + F.month(day) - 1).cast("long")
    raise ValueError(f"grain must be day, week or month, not {grain!r}")

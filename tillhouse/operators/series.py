"""Time series operators that treat periods with no rows as zero."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, total
from tillhouse.functions.times import period_number


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "order_date") -> DateSpan:
        """Return the range of dates in `df`, or a single placeholder day if there are none."""
        first, last = df.agg(F.min(date_col), F.max(date_col)).first()
        return cls(first, last) if first else cls(date(1970, 1, 1), date(1970, 1, 1))

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def following(self, num_days: int) -> DateSpan:
        """Return the span of `num_days` days immediately after this one."""
        return DateSpan(self.last + timedelta(1), self.last + timedelta(num_days))

    def contains(self, date_col: str) -> Column:
        """Return a condition that is true when `date_col` falls within the span."""
        return F.col(date_col).between(self.first, self.last)

    def each_date(self) -> Column:
        """Explode each input row into one row per date in the span."""
        return F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))

    def place(self, date_col: Column | str, grain: str) -> Column:
        """Return a date's zero-based day, week or month index relative to the start of the span."""
        return period_number(date_col, grain) - period_number(F.lit(self.first), grain)

    def periods(self, grain: str) -> Column:
        """Return the number of days, weeks or months that the span overlaps."""
        return self.place(F.lit(self.last), grain) + 1


def fill_missing_dates(
    df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add zero-filled rows for missing dates between each key's first and last date.

    `df` must have one row per key and date, so the date range bounds the size of each window sort.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    intervals = df.withColumn("_until", F.coalesce(F.date_sub(next_date, 1), date_col))
    measures = [
        f"IF(_day = {date_col}, {c}, 0) AS {c}"
        for c in df.columns
        if c not in (*keys, date_col)
    ]
    filled = intervals.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    return filled.selectExpr(*keys, f"_day AS {date_col}", *measures)


def fit_linear_trends(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    span: DateSpan,
    grain: str,
    date_col: str = "order_date",
) -> DataFrame:
    """Fit a least-squares line to each key's sum of `value_col` per period of the span.

    Returns `series_total`, `active_periods`, `mean` and `slope` (null for a single-period span).
    Empty periods contribute nothing to the regression sums, so they are never generated. The sums
    are exact, so the sign of a slope does not depend on the partitioning.
    """
    num_periods = span.periods(grain)
    series = df.groupBy(*keys, span.place(date_col, grain).alias("_place")).agg(
        total(value_col).cast("decimal(28,4)").alias("_value")
    )
    doubled_offset = (F.col("_place") * 2 - (num_periods - 1)).cast("decimal(7,0)")
    moment = F.sum(F.col("_value") * doubled_offset)
    return series.groupBy(*keys).agg(
        F.sum("_value").alias("series_total"),
        F.count("*").alias("active_periods"),
        safe_divide(F.sum("_value"), num_periods).alias("mean"),
        (safe_divide(moment, (num_periods * num_periods - 1) * num_periods) * 6).alias(
            "slope"
        ),
    )


def forecast_trend(span: DateSpan, grain: str, horizon: Column) -> Column:
    """Extrapolate a trend from `fit_linear_trends` to `horizon` periods after the span's last period."""
    return F.col("mean") + F.coalesce("slope", F.lit(0.0)) * (
        (span.periods(grain) - 1) / 2 + horizon
    )

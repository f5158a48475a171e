"""Time-based train/holdout split and shared forecasting utilities."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.series import DateSpan

# Exactly 52 weeks, so that year-over-year comparisons align on the same weekday.
YEAR = timedelta(days=364)
# Smoothing pseudocount: the number of orders or units at which the data and the prior have equal weight.
PRIOR_COUNT = 50.0


@dataclass(frozen=True)
class Holdout:
    """A split that holds out the last `days` days of a span and uses all earlier dates for training."""

    span: DateSpan
    days: int

    @property
    def training(self) -> DateSpan:
        return DateSpan(self.span.first, self.span.last - timedelta(self.days))

    @property
    def held_out(self) -> DateSpan:
        return self.training.following(self.days)

    def training_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("order_date") <= self.training.last)

    def held_out_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("order_date") > self.training.last)


def decayed_daily_rate(count: Column, span: DateSpan, half_life: int) -> Column:
    """Return an aggregate expression for the exponentially weighted daily mean of `count` over `span`."""
    age = F.datediff(F.lit(span.last), "order_date")
    weight = F.pow(0.5, age / half_life).cast("decimal(13,12)")
    decay = 0.5 ** (1 / half_life)
    total_weight = (1 - decay ** max(span.days, 1)) / (1 - decay)
    return (
        total(weight * count, where=span.contains("order_date")).cast("double")
        / total_weight
    )


def compute_seasonal_lift(
    df: DataFrame, count: Column, training: DateSpan, days: int, half_life: int
) -> float:
    """Estimate the seasonal lift for the next `days` days from the same period a year earlier.

    The lift is the smoothed ratio of that period's actual count to the count expected from the
    preceding daily rate. Returns 1 if there is not enough history.
    """
    lagged_span = DateSpan(training.first, training.last - YEAR)
    if lagged_span.days < half_life:
        return 1.0
    horizon_total = total(
        count, where=lagged_span.following(days).contains("order_date")
    )
    actual, rate = df.agg(
        horizon_total, decayed_daily_rate(count, lagged_span, half_life)
    ).first()
    return (actual + PRIOR_COUNT) / (rate * days + PRIOR_COUNT)


def compute_weekday_shares(
    df: DataFrame, count: Column, training: DateSpan
) -> list[float]:
    """Return each weekday's share of the weekly `count`, Monday first; uniform if there is no data."""
    counts = dict(df.groupBy(F.weekday("order_date")).agg(total(count)).collect())
    full_weeks, extra_days = divmod(training.days, 7)
    overall_rate = (sum(counts.values()) + 1) / (training.days + 1)
    rates = []
    for weekday in range(7):
        occurrences = full_weeks + (
            (weekday - training.first.weekday()) % 7 < extra_days
        )
        rates.append((counts.get(weekday, 0) + overall_rate) / (occurrences + 1))
    return [rate / sum(rates) for rate in rates]


def build_error_report(df: DataFrame, *targets: str) -> DataFrame:
    """Return the total squared and absolute errors of the model and baseline for each target.

    Compares `predicted_<target>` and `baseline_<target>` against `actual_<target>`.
    """
    reports = []
    for target in targets:
        errors = [F.lit(target).alias("figure")]
        for name, prefix in (("model", "predicted"), ("baseline", "baseline")):
            residual = (F.col(f"{prefix}_{target}") - F.col(f"actual_{target}")).cast(
                "double"
            )
            errors.append(total(residual * residual).alias(f"{name}_squared_error"))
            errors.append(total(F.abs(residual)).alias(f"{name}_absolute_error"))
        reports.append(F.struct(*errors))
    return df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))

"""Date and time expressions."""

from collections.abc import Iterable
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports dates before the year 1000."""
    return F.lit(day.isoformat()).cast("date")


def trunc_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def expand_months(months: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Return month start dates padded by `before` and `after` months, skipping out-of-range years."""
    month_indices = {
        month.year * 12 + month.month - 1 + offset
        for month in months
        for offset in range(-before, after + 1)
    }
    year_months = (divmod(index, 12) for index in month_indices)
    return {
        date(year, month + 1, 1)
        for year, month in year_months
        if MINYEAR <= year <= MAXYEAR
    }


def trunc_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def is_between(day: Column | str, start: date | None, end: date | None) -> Column:
    """Test whether `day` is in [start, end]. None means unbounded, and a null day returns false."""
    day = F.to_date(day)
    in_range = day.isNotNull()
    if start is not None:
        in_range &= day >= start
    if end is not None:
        in_range &= day <= end
    return in_range


def date_range(start: Column, end: Column, step_days: int = 1) -> Column:
    """Return the dates in [start, end], or null for reversed bounds, where `sequence` would fail."""
    return F.when(
        start <= end, F.sequence(start, end, F.expr(f"INTERVAL {step_days} DAYS"))
    )

"""Bitmasks of the days in a calendar month, stored as longs. Bit 0 is the first of the month."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DAYS_IN_MONTH = 31


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def day_mask(day: Column | str) -> Column:
    """Return a mask with only the given day's bit set."""
    return _bit(F.dayofmonth(day) - 1)


def full_month_mask(month: Column | str) -> Column:
    """Return a mask with every day of the month set."""
    return _bit(F.dayofmonth(F.last_day(month))) - 1


def span_mask(month: Column | str, start: Column | str, end: Column | str) -> Column:
    """Return a mask of the days of `month` in [start, end]. A null bound means unbounded."""
    low_bit = F.greatest(F.datediff(start, month), F.lit(0))
    high_bit = F.datediff(F.least(end, F.last_day(month)), month)
    return F.when(low_bit <= high_bit, _bit(high_bit + 1) - _bit(low_bit)).otherwise(0)


def earliest_day(month: Column | str, mask: Column) -> Column:
    """Return the earliest date in the mask, or null if the mask is empty."""
    below_lowest_bit = mask.bitwiseAND(-mask) - 1
    return F.when(mask != 0, F.date_add(month, F.bit_count(below_lowest_bit)))


def latest_day(month: Column | str, mask: Column) -> Column:
    """Return the latest date in the mask, or null if the mask is empty."""
    return F.when(mask != 0, F.date_add(month, F.length(F.bin(mask)) - 1))


def stretch(month: Column | str, mask: Column, window_days: int) -> Column:
    """Extend each set bit to a window of `window_days` starting on that day, clipped at month end."""
    window_days = min(window_days, MAX_DAYS_IN_MONTH)
    covered_days = 1
    while covered_days < window_days:
        shift = min(covered_days, window_days - covered_days)
        mask = mask.bitwiseOR(F.shiftleft(mask, shift))
        covered_days += shift
    return mask.bitwiseAND(full_month_mask(month))

"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY
from tenuremart.defaults import CALENDAR_END, CALENDAR_START

# 52 weeks: the offset to the same weekday in the prior year.
PRIOR_YEAR_DAYS = 364

_SUNDAY_WEEK_START = "date_sub(date_day, dayofweek(date_day) - 1)"
_QUARTER_START = "trunc(date_day, 'quarter')"
_PRIOR_YEAR_DATE = "add_months(date_day, -12)"
_PRIOR_YEAR_SAME_WEEKDAY = f"date_sub(date_day, {PRIOR_YEAR_DAYS})"

# Maps each column name to its (data type, SQL expression, description).
ATTRIBUTES = {
    DATE_DAY: ("date", DATE_DAY, "The calendar day."),
    "previous_day": ("date", "date_sub(date_day, 1)", "The day before."),
    "next_day": ("date", "date_add(date_day, 1)", "The day after."),
    "day_of_week": ("int", "dayofweek(date_day)", "1 for Sunday to 7 for Saturday."),
    "iso_day_of_week": (
        "int",
        "weekday(date_day) + 1",
        "1 for Monday to 7 for Sunday.",
    ),
    "day_of_month": ("int", "dayofmonth(date_day)", "1 to 31."),
    "day_of_year": ("int", "dayofyear(date_day)", "1 to 366."),
    "day_name": (
        "string",
        "date_format(date_day, 'EEEE')",
        "The weekday, such as Monday.",
    ),
    "day_name_short": (
        "string",
        "date_format(date_day, 'EEE')",
        "The weekday, such as Mon.",
    ),
    "week_start": ("date", "trunc(date_day, 'week')", "The Monday of the ISO week."),
    "week_end": (
        "date",
        "date_add(trunc(date_day, 'week'), 6)",
        "The Sunday of the ISO week.",
    ),
    "iso_week": ("int", "weekofyear(date_day)", "The number of the ISO week."),
    "iso_year": (
        "int",
        "extract(yearofweek FROM date_day)",
        "The year of the ISO week.",
    ),
    "sunday_week_start": (
        "date",
        _SUNDAY_WEEK_START,
        "The Sunday on or before the day.",
    ),
    "sunday_week_end": (
        "date",
        f"date_add({_SUNDAY_WEEK_START}, 6)",
        "The Saturday on or after the day.",
    ),
    "sunday_week": (
        "int",
        "int((dayofyear(date_day) + 7 - dayofweek(date_day)) div 7)",
        "The number of the Sunday-based week; 0 before the year's first Sunday.",
    ),
    "month": ("int", "month(date_day)", "1 to 12."),
    "month_name": (
        "string",
        "date_format(date_day, 'MMMM')",
        "The month, such as January.",
    ),
    "month_name_short": (
        "string",
        "date_format(date_day, 'MMM')",
        "The month, such as Jan.",
    ),
    "month_start": ("date", "trunc(date_day, 'month')", "The first day of the month."),
    "month_end": ("date", "last_day(date_day)", "The last day of the month."),
    "quarter": ("int", "quarter(date_day)", "1 to 4."),
    "quarter_start": ("date", _QUARTER_START, "The first day of the quarter."),
    "quarter_end": (
        "date",
        f"last_day(add_months({_QUARTER_START}, 2))",
        "The quarter's last day.",
    ),
    "year": ("int", "year(date_day)", "The calendar year."),
    "year_start": ("date", "trunc(date_day, 'year')", "The first day of the year."),
    "year_end": (
        "date",
        "make_date(year(date_day), 12, 31)",
        "The last day of the year.",
    ),
    "prior_year_date": (
        "date",
        _PRIOR_YEAR_DATE,
        "The same date a year earlier; never 29 February.",
    ),
    "prior_year_weekday": (
        "date",
        _PRIOR_YEAR_SAME_WEEKDAY,
        "The same weekday 52 weeks earlier.",
    ),
    "prior_year_week_start": (
        "date",
        f"trunc({_PRIOR_YEAR_SAME_WEEKDAY}, 'week')",
        "The Monday of the ISO week 52 weeks earlier.",
    ),
    "prior_year_week_end": (
        "date",
        f"date_add(trunc({_PRIOR_YEAR_SAME_WEEKDAY}, 'week'), 6)",
        "The Sunday of the ISO week 52 weeks earlier.",
    ),
    "prior_year_month_start": (
        "date",
        f"trunc({_PRIOR_YEAR_DATE}, 'month')",
        "The first day of the same month a year earlier.",
    ),
    "prior_year_month_end": (
        "date",
        f"last_day({_PRIOR_YEAR_DATE})",
        "The last day of the same month a year earlier.",
    ),
}


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension, with one row per day from `start` to `end` inclusive."""
    days = spark.range(max((end - start).days + 1, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(DATE_DAY)
    )
    return days.selectExpr(
        *[f"{sql} AS {name}" for name, (_, sql, _) in ATTRIBUTES.items()]
    )

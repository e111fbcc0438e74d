"""Daily user metrics fact table: daily and seven-day active users, open users and active rate."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACTIVE_RATE,
    DAILY_ACTIVE,
    DATE_DAY,
    OPEN_USERS,
    SEVEN_DAY_ACTIVE,
    USER_ID,
)
from tenuremart.defaults import CALENDAR_END, CALENDAR_START
from tenuremart.functions.dates import date_range
from tenuremart.models.activity import active_days
from tenuremart.models.coverage import Coverage, build_coverage_from_logs
from tenuremart.models.open_users import open_days
from tenuremart.operators import day_sets
from tenuremart.operators.rows import union_all
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs

WINDOW_DAYS = 7
LOOKBACK_DAYS = WINDOW_DAYS - 1
ACTIVE_USER_WINDOWS = {DAILY_ACTIVE: 1, SEVEN_DAY_ACTIVE: WINDOW_DAYS}
COUNT_COLUMNS = (DAILY_ACTIVE, SEVEN_DAY_ACTIVE, OPEN_USERS)


def filter_metric_days(
    calendar: DataFrame, first_active: Column | date | None, as_of: date
) -> DataFrame:
    """Return the calendar days from six days before the first activity through `as_of`.

    The result is empty if there is no activity.
    """
    start_date = F.date_sub(F.lit(first_active).cast("date"), LOOKBACK_DAYS)
    return calendar.select(DATE_DAY).filter(F.col(DATE_DAY).between(start_date, as_of))


def find_first_positive_day(
    counts: DataFrame, count_col: str, day: str = DATE_DAY
) -> DataFrame:
    """Return one row with `first_day`, the earliest day with a positive count, or null if none.

    Aggregating a struct of all columns lets Spark reuse the shuffle of `counts`.
    """
    row_struct = F.struct(day, *[name for name in counts.columns if name != day])
    return counts.agg(
        F.min(F.when(F.col(count_col) > 0, row_struct))[day].alias("first_day")
    )


def metric_days_array(first_active: Column, as_of: date) -> Column:
    """Return the days that `filter_metric_days` selects from the standard calendar, as an array."""
    start_date = F.greatest(
        F.date_sub(first_active, LOOKBACK_DAYS), F.lit(CALENDAR_START)
    )
    return F.when(
        first_active.isNotNull(),
        date_range(start_date, F.lit(min(as_of, CALENDAR_END))),
    )


def build_date_spine(
    counts: DataFrame, as_of: date, activity_col: str = DAILY_ACTIVE
) -> DataFrame:
    """Build the fact table's date spine from daily counts, using `activity_col` to detect activity."""
    days = F.explode(metric_days_array(F.col("first_day"), as_of))
    return find_first_positive_day(counts, activity_col).select(days.alias(DATE_DAY))


def active_user_counts(
    activity: DataFrame,
    windows: Mapping[str, int] = ACTIVE_USER_WINDOWS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the exact distinct count of active users for each day and named trailing window."""
    window_sets = day_sets.expand_trailing_windows(activity, [*by, USER_ID], windows)
    return day_sets.count_per_day(window_sets, list(windows), DATE_DAY, by)


def open_user_counts(open_sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the users with an open account on each day."""
    renamed_sets = open_sets.withColumnRenamed("days", OPEN_USERS)
    return day_sets.count_per_day(renamed_sets, [OPEN_USERS], DATE_DAY, by)


def join_counts_to_spine(spine: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Align daily counts with the rows of `spine`, filling missing counts with 0."""
    count_cols = [
        name
        for count_df in count_dfs
        for name in count_df.columns
        if name not in spine.columns
    ]
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    unioned = union_all([spine.withColumn("_listed", F.lit(True)), *count_dfs])
    aggregated = unioned.groupBy(*spine.columns).agg(
        *totals, F.bool_or("_listed").alias("_listed")
    )
    return aggregated.filter("_listed").drop("_listed")


def with_active_rate(counts: DataFrame) -> DataFrame:
    """Add the seven-day active rate, which is null when no user has an open account.

    The rate can exceed 1, because a user stays seven-day active for up to six days after closing
    their account.
    """
    return counts.withColumn(ACTIVE_RATE, F.try_divide(SEVEN_DAY_ACTIVE, OPEN_USERS))


def build_user_metrics_daily(
    transactions: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Build the fact table from day sets, without materializing a row per user and day."""
    active_counts = active_user_counts(active_days(transactions, coverage))
    open_counts = open_user_counts(open_days(coverage, as_of))
    return with_active_rate(
        join_counts_to_spine(
            build_date_spine(active_counts, as_of), active_counts, open_counts
        )
    )


def build_metrics_from_logs(logs: AccountLogs, as_of: date) -> DataFrame:
    """Build the fact table directly from the raw logs."""
    return build_user_metrics_daily(
        logs[TRANSACTIONS], build_coverage_from_logs(logs), as_of
    )


def build_metrics_from_daily_rows(
    spine: DataFrame, user_activity: DataFrame, open_users: DataFrame
) -> DataFrame:
    """Build the fact rows for the days in `spine` from the two tables at user-day grain.

    `user_activity` must include a six-day lookback before `spine`.
    """
    active_counts = active_user_counts(
        day_sets.from_days_unaggregated(user_activity, [USER_ID], "date")
    )
    open_counts = open_users.groupBy(DATE_DAY).agg(F.count("*").alias(OPEN_USERS))
    return with_active_rate(join_counts_to_spine(spine, active_counts, open_counts))

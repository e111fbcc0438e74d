"""Variants of the daily user metrics for other populations, windows, segments and grains."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACTIVE_RATE,
    DAILY_ACTIVE,
    DATE_DAY,
    OPEN_USERS,
    SEVEN_DAY_ACTIVE,
    ACCOUNT_TYPE,
    USER_ID,
)
from tenuremart.defaults import CALENDAR_START
from tenuremart.models import metrics
from tenuremart.models.activity import active_days
from tenuremart.models.calendar import PRIOR_YEAR_DAYS
from tenuremart.models.coverage import Coverage
from tenuremart.models.open_users import open_days
from tenuremart.operators import day_sets
from tenuremart.operators.rows import union_all
from tenuremart.session import materialize

ROLLING_WINDOWS = {"active_1d": 1, "active_7d": 7, "active_28d": 28, "active_90d": 90}


def compute_eligible_only_metrics(
    transactions: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Compute daily metrics with seven-day actives limited to open users, so the rate is <= 1."""
    activity = active_days(transactions, coverage)
    user_masks = _build_metric_masks(activity, coverage, as_of).withColumn(
        SEVEN_DAY_ACTIVE, F.col(SEVEN_DAY_ACTIVE).bitwiseAND(F.col(OPEN_USERS))
    )
    counts = day_sets.count_per_day(user_masks, metrics.COUNT_COLUMNS, DATE_DAY)
    return metrics.with_active_rate(
        metrics.join_counts_to_spine(metrics.build_date_spine(counts, as_of), counts)
    )


def compute_rolling_active_users(activity: DataFrame, as_of: date) -> DataFrame:
    """Compute exact active user counts over trailing windows, and stickiness (DAU / 28-day MAU)."""
    counts = metrics.active_user_counts(activity, ROLLING_WINDOWS)
    daily = metrics.join_counts_to_spine(
        metrics.build_date_spine(counts, as_of, "active_1d"), counts
    )
    return daily.withColumn("stickiness", F.try_divide("active_1d", "active_28d"))


def compute_metrics_by_account_type(
    transactions: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Compute daily metrics per account type. A user is counted under every type they hold."""
    active_counts = metrics.active_user_counts(
        active_days(transactions, coverage, by=[ACCOUNT_TYPE]), by=[ACCOUNT_TYPE]
    )
    open_counts = metrics.open_user_counts(
        open_days(coverage, as_of, by=[ACCOUNT_TYPE]), by=[ACCOUNT_TYPE]
    )
    spine = (
        coverage.holders.select(ACCOUNT_TYPE)
        .distinct()
        .withColumn(
            "first_active",
            metrics.find_first_positive_day(active_counts, DAILY_ACTIVE).scalar(),
        )
        .select(
            ACCOUNT_TYPE,
            F.explode(metrics.metric_days_array(F.col("first_active"), as_of)).alias(
                DATE_DAY
            ),
        )
    )
    return metrics.with_active_rate(
        metrics.join_counts_to_spine(spine, active_counts, open_counts)
    )


def compute_metrics_by_signup_cohort(
    transactions: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Compute the seven-day active rate per signup cohort (the month of a user's first open day)."""
    user_masks = _build_metric_masks(
        active_days(transactions, coverage), coverage, as_of
    )
    open_month = F.when(F.col(OPEN_USERS) != 0, F.col("month"))
    user_masks = user_masks.withColumn(
        "cohort_month", F.min(open_month).over(Window.partitionBy(USER_ID))
    )
    counts = day_sets.count_per_day(
        user_masks, [SEVEN_DAY_ACTIVE, OPEN_USERS], DATE_DAY, ["cohort_month"]
    )
    return metrics.with_active_rate(counts.filter(F.col(DATE_DAY) <= as_of))


def build_user_month_masks(
    transactions: DataFrame, coverage: Coverage, as_of: date, since: date | None = None
) -> DataFrame:
    """Return one row per user and month with `active` and `open` day bitmasks, up to `as_of`."""
    masks_by_name = {
        "active": active_days(transactions, coverage),
        "open": open_days(coverage, as_of),
    }
    combined = union_all(
        day_sets.between(masks, since, as_of).withColumnRenamed("days", name)
        for name, masks in masks_by_name.items()
    )
    return day_sets.union_by_key(combined, [USER_ID], list(masks_by_name))


def compute_calendar_rollup(
    transactions: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Count distinct active and open users per week, month, quarter and year.

    Daily distinct counts are not additive, because a user can be active on many days. Instead, each
    user is counted in their first month within a calendar unit, so only totals are held in memory.
    """
    user_masks = build_user_month_masks(
        transactions, coverage, as_of, since=CALENDAR_START
    )
    user_masks = materialize(user_masks, "user-months")
    user_weeks = day_sets.count_days_per_week(
        user_masks, [USER_ID], ["active", "open"]
    ).select(
        F.lit("week").alias("grain"), F.col("week_start").alias("unit_start"), "active"
    )
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("unit_start")
        )
        for grain in ("month", "quarter", "year")
    ]
    prior_months_window = (
        Window.partitionBy(USER_ID)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_active = F.col("active") != 0
    user_months_by_grain = user_masks.withColumns(
        {
            "last_open": F.max("month").over(prior_months_window),
            "last_active": F.max(F.when(is_active, F.col("month"))).over(
                prior_months_window
            ),
        }
    ).select(
        "last_open",
        "last_active",
        F.bit_count("active").alias("active"),
        F.inline(F.array(*grain_structs)),
    )

    def is_first_in_unit(previous_month_col: str) -> Column:
        return F.isnull(previous_month_col) | (
            F.col(previous_month_col) < F.col("unit_start")
        )

    rollup = (
        union_all([user_weeks, user_months_by_grain])
        .groupBy("grain", "unit_start")
        .agg(
            F.count_if(is_active & is_first_in_unit("last_active")).alias(
                "active_users"
            ),
            F.count_if(is_first_in_unit("last_open")).alias("open_users"),
            F.sum("active").alias("active_user_days"),
        )
    )
    return rollup.withColumn("active_rate", F.col("active_users") / F.col("open_users"))


def compare_to_prior_year(daily_metrics: DataFrame) -> DataFrame:
    """Compare each day's seven-day active users and rate with the same weekday a year earlier."""
    prior_year_window = (
        Window.partitionBy(F.weekday(DATE_DAY))
        .orderBy(F.unix_date(DATE_DAY))
        .rangeBetween(-PRIOR_YEAR_DAYS, -PRIOR_YEAR_DAYS)
    )
    return daily_metrics.select(
        DATE_DAY,
        SEVEN_DAY_ACTIVE,
        ACTIVE_RATE,
        F.date_sub(DATE_DAY, PRIOR_YEAR_DAYS).alias("prior_date"),
        F.max(SEVEN_DAY_ACTIVE).over(prior_year_window).alias("prior_active_users"),
        F.max(ACTIVE_RATE).over(prior_year_window).alias("prior_rate"),
    ).withColumns(
        {
            "active_ratio": F.try_divide(SEVEN_DAY_ACTIVE, "prior_active_users"),
            "rate_ratio": F.try_divide(ACTIVE_RATE, "prior_rate"),
        }
    )


def _build_metric_masks(
    activity: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Return one row per user and month with a day bitmask for each of the three daily counts."""
    active_masks = day_sets.expand_trailing_windows(
        activity, [USER_ID], metrics.ACTIVE_USER_WINDOWS
    )
    open_masks = open_days(coverage, as_of).withColumnRenamed("days", OPEN_USERS)
    return active_masks.join(open_masks, [USER_ID, "month"], "full").fillna(0)

"""Account lifecycle analytics: open spans, daily flows, survival and dormancy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    TRANSACTION_COUNT,
    DATE_DAY,
    ACCOUNT_TYPE,
    USER_ID,
)
from tenuremart.models.coverage import Coverage
from tenuremart.models.open_users import build_open_spans
from tenuremart.operators.spans import fill_missing_days, merge_spans

DORMANCY_DAYS = 90


def user_open_spans(coverage: Coverage, as_of: date) -> DataFrame:
    """Return each user's contiguous spans of days with an open account, and the gap before each."""
    previous_end = F.lag("last_day").over(
        Window.partitionBy(USER_ID).orderBy("first_day")
    )
    return merge_spans(build_open_spans(coverage.rows(), as_of), [USER_ID]).select(
        USER_ID,
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).alias("open_days"),
        (F.datediff("first_day", previous_end) - 1).alias("gap_days"),
    )


def compute_account_flows(coverage: Coverage, as_of: date) -> DataFrame:
    """Count open, gained and lost accounts per account type and day.

    Only span boundaries are aggregated; the open count is the running total of gains minus losses.
    """
    spans = merge_spans(
        build_open_spans(coverage.rows(), as_of, until=as_of),
        [ACCOUNT_ID, ACCOUNT_TYPE],
    )
    boundaries = spans.select(
        ACCOUNT_TYPE, F.posexplode(F.array("first_day", F.date_add("last_day", 1)))
    )
    flows = boundaries.groupBy(ACCOUNT_TYPE, F.col("col").alias(DATE_DAY)).agg(
        F.count_if(F.col("pos") == 0).alias("gained"),
        F.count_if(F.col("pos") == 1).alias("lost"),
    )
    open_count = F.sum(F.col("gained") - F.col("lost")).over(
        Window.partitionBy(ACCOUNT_TYPE).orderBy(DATE_DAY)
    )
    daily = fill_missing_days(flows, [ACCOUNT_TYPE], DATE_DAY, until=as_of)
    return daily.select(
        ACCOUNT_TYPE, DATE_DAY, open_count.alias("open_accounts"), "gained", "lost"
    )


def compute_survival_curve(dim: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of account periods for each account type.

    A period that has not ended by `as_of` is right-censored: it counts as at risk until that day.
    """
    is_closed = F.coalesce(F.col("valid_to_date") <= as_of, F.lit(False))
    durations = build_open_spans(dim, as_of, until=as_of).select(
        ACCOUNT_ID,
        "valid_from_at",
        ACCOUNT_TYPE,
        F.datediff("last_day", "first_day").alias("duration_days"),
        is_closed.alias("is_closed"),
    )
    event_counts = (
        durations.distinct()
        .groupBy(ACCOUNT_TYPE, "duration_days")
        .agg(
            F.count_if("is_closed").alias("closed"),
            F.count_if(~F.col("is_closed")).alias("censored"),
        )
    )
    type_window = Window.partitionBy(ACCOUNT_TYPE)
    at_risk = F.sum(F.col("closed") + F.col("censored")).over(
        type_window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(1 - F.col("closed") / F.col("at_risk")).over(
        type_window.orderBy("duration_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        ACCOUNT_TYPE,
        "duration_days",
        "at_risk",
        "closed",
        "censored",
        survival.alias("survival"),
    )


def find_dormant_accounts(
    transactions: DataFrame, dim: DataFrame, as_of: date, days: int = DORMANCY_DAYS
) -> DataFrame:
    """Return accounts with no transactions in the last `days` days and one period open throughout."""
    window_start = as_of - timedelta(days=days - 1)
    continuously_open = (
        build_open_spans(dim, as_of)
        .filter((F.col("first_day") <= window_start) & (F.col("last_day") >= as_of))
        .groupBy(ACCOUNT_ID)
        .agg(F.min("first_day").alias("open_since"))
    )
    last_activity = (
        transactions.filter((F.col(TRANSACTION_COUNT) > 0) & (F.col("date") <= as_of))
        .groupBy(ACCOUNT_ID)
        .agg(F.max("date").alias("last_used_date"))
    )
    is_dormant = F.isnull("last_used_date") | (F.col("last_used_date") < window_start)
    return continuously_open.join(last_activity, ACCOUNT_ID, "left").filter(is_dormant)

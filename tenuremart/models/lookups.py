"""Account dimension lookups: current state, point-in-time, by date and with calendar attributes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, DATE_DAY, ACCOUNT_TYPE, USER_ID
from tenuremart.operators.as_of import join_version_as_of
from tenuremart.operators.rows import ROW_WEIGHT, get_row_weight

CALENDAR_ATTRIBUTES = ("day_name", "week_start", "month_start", "quarter", "year")


def current_accounts(dim: DataFrame) -> DataFrame:
    """Return the periods that have no close event, with their user and account type."""
    return dim.filter("is_current").select(
        "account_sk", ACCOUNT_ID, USER_ID, ACCOUNT_TYPE, "valid_from_at"
    )


def join_accounts_as_of(
    requests: DataFrame, dim: DataFrame, time_col: str
) -> DataFrame:
    """Join each request to the account version that was valid at its `time_col` timestamp.

    Dirty lifecycle data can produce multiple matches, which are counted in `matching_rows`. The
    version with the latest start is chosen, with ties broken by the minimum user and type.
    """
    dim_cols = ["account_sk", USER_ID, ACCOUNT_TYPE, "valid_from_at", "valid_to_at"]
    joined = join_version_as_of(
        requests,
        dim.select(ACCOUNT_ID, *dim_cols, get_row_weight(dim).alias(ROW_WEIGHT)),
        ACCOUNT_ID,
        time_col,
        valid_from="valid_from_at",
        valid_to="valid_to_at",
        prefer_least=[USER_ID, ACCOUNT_TYPE],
    )
    return joined.select(*requests.columns, "matching_rows", *dim_cols)


def with_latest_period(account_days: DataFrame, dim: DataFrame) -> DataFrame:
    """Join each (`date`, account) row to the latest period that started on or before the date.

    Adds `is_known` (whether the account exists in the dimension), `account_sk`, `valid_from_at`
    and `valid_to_date`. If that period does not cover the date, no other period does, because a
    period that starts later never ends earlier.

    Each account's timeline is split into segments at its start dates. The range join compares a
    row with at most one segment per calendar day and matches exactly one, so no rows are dropped
    or duplicated.
    """
    period = F.struct("valid_from_at", "account_sk", "valid_to_date")
    next_start = F.lead("valid_from_date").over(
        Window.partitionBy(ACCOUNT_ID).orderBy("valid_from_date")
    )
    is_first = (
        F.row_number().over(Window.partitionBy(ACCOUNT_ID).orderBy("valid_from_date"))
        == 1
    )
    segments = (
        dim.groupBy(ACCOUNT_ID, "valid_from_date")
        .agg(F.max(period).alias("period"))
        .select(
            F.col(ACCOUNT_ID).alias("segment_account"),
            F.when(~is_first, F.col("valid_from_date")).alias("segment_from"),
            F.coalesce(F.date_sub(next_start, 1), F.lit(date.max)).alias("segment_to"),
            "valid_from_date",
            "period",
        )
    )
    join_condition = (F.col(ACCOUNT_ID) == F.col("segment_account")) & F.col(
        "date"
    ).between(F.coalesce("segment_from", "date"), F.col("segment_to"))
    started_period = F.when(F.col("valid_from_date") <= F.col("date"), F.col("period"))
    return (
        account_days.join(segments, join_condition, "left")
        .withColumns(
            {"is_known": F.isnotnull("segment_account"), "period": started_period}
        )
        .select(*account_days.columns, "is_known", "period.*")
    )


def with_account_key(account_days: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the surrogate key and start of the latest period covering each (`date`, account) row."""
    has_ended = F.col("valid_to_date") < F.col("date")
    period_cols = [
        F.when(has_ended, None).otherwise(F.col(name)).alias(name)
        for name in ("account_sk", "valid_from_at")
    ]
    return with_latest_period(account_days, dim).select(
        *account_days.columns, *period_cols
    )


def join_periods_to_calendar(dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each period with calendar attributes for its start (`from_`) and end (`to_`) dates."""
    output_cols = [ACCOUNT_ID, "valid_from_at", "valid_to_at"]
    for prefix in ("from", "to"):
        attribute_cols = [f"{prefix}_{name}" for name in CALENDAR_ATTRIBUTES]
        dates = calendar.select(DATE_DAY, *CALENDAR_ATTRIBUTES).toDF(
            f"valid_{prefix}_date", *attribute_cols
        )
        dim = dim.join(dates, f"valid_{prefix}_date", "left")
        output_cols += attribute_cols
    return dim.select(*output_cols)

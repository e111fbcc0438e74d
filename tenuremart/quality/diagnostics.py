"""Diagnostic queries for investigating failed checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, ACCOUNT_STATUS, STATUSES
from tenuremart.functions.dates import epoch_hours
from tenuremart.functions.labels import first_matching_label, label_rank
from tenuremart.models.lookups import with_latest_period
from tenuremart.operators.rows import count_by, join_skewed, union_all
from tenuremart.operators.running import RunningAggregate, with_running_aggregates
from tenuremart.quality.periods import current_counts


def summarize_current_counts(dim: DataFrame) -> DataFrame:
    """Count the accounts with no current row (closed) or multiple current rows (invalid)."""
    return (
        current_counts(dim)
        .filter("current_count != 1")
        .groupBy("current_count")
        .agg(F.count("*").alias("number_of_accounts"))
        .orderBy("current_count")
    )


def count_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return the row count `n` for each value of `column`, most frequent first."""
    return count_by(df, [column], "n").orderBy(F.desc("n"), column)


def trace_account_events(history: DataFrame, account_id: str) -> DataFrame:
    """Return an account's events in chronological order."""
    return history.filter(F.col(ACCOUNT_ID) == account_id).orderBy(
        "event_ts", label_rank(ACCOUNT_STATUS, STATUSES)
    )


def trace_account_periods(dim: DataFrame, account_id: str) -> DataFrame:
    """Return an account's periods in chronological order."""
    return dim.filter(F.col(ACCOUNT_ID) == account_id).orderBy("valid_from_at")


def trace_accounts(
    history: DataFrame, dim: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return a timeline of events and periods for each given account, numbered by `step`."""
    events = history.select(
        ACCOUNT_ID,
        F.col(ACCOUNT_STATUS).alias("entry"),
        F.col("event_ts").alias("entry_ts"),
    )
    periods = dim.select(
        ACCOUNT_ID,
        F.lit("period").alias("entry"),
        F.col("valid_from_at").alias("entry_ts"),
        "valid_to_at",
        "is_current",
    )
    timeline = with_running_aggregates(
        join_skewed(
            union_all([events, periods]),
            accounts.select(ACCOUNT_ID),
            [ACCOUNT_ID],
            "left_semi",
        ),
        [ACCOUNT_ID],
        slice_by=epoch_hours("entry_ts"),
        refine_by=F.unix_micros("entry_ts"),
        order_by=["entry_ts", label_rank("entry", [*STATUSES, "period"])],
        earlier=RunningAggregate(F.sum, F.lit(1)),
    )
    step = (F.zeroifnull("earlier") + 1).alias("step")
    return timeline.select(
        ACCOUNT_ID, step, "entry", "entry_ts", "valid_to_at", "is_current"
    )


def find_dropped_transactions(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Return the staged counts excluded from user activity, with the first matching `reason`."""
    reason = first_matching_label(
        {
            "null_key": F.isnull("date") | F.isnull(ACCOUNT_ID),
            "null_count": F.isnull(TRANSACTION_COUNT),
            "not_positive": F.col(TRANSACTION_COUNT) <= 0,
            "unknown_account": ~F.col("is_known"),
            "before_opening": F.isnull("valid_from_at"),
            "closed": F.col("date") > F.col("valid_to_date"),
        }
    )
    with_reason = with_latest_period(staged, dim).select(
        *staged.columns, reason.alias("reason")
    )
    return with_reason.filter(F.isnotnull("reason"))

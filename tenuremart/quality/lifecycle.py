"""Checks on the order of lifecycle events.

An account's events are ordered by timestamp (nulls first), then by status: created, closed,
reopened. All events with a null account ID are treated as one account.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, ACCOUNT_STATUS, STATUSES
from tenuremart.functions.dates import epoch_hours
from tenuremart.functions.labels import all_matching_labels, label_rank
from tenuremart.models.history import build_expected_periods
from tenuremart.operators.rows import union_all
from tenuremart.operators.running import RunningAggregate, with_running_aggregates
from tenuremart.quality.generic import check_row_counts, compare_row_counts

MIN_TIME_SENTINEL = -(2**63)


def check_one_created_first(history: DataFrame) -> DataFrame:
    """Return the accounts without exactly one creation, or whose first event is not a creation.

    `violation_type` is the creation count as a string, or 'first_event_not_created'.
    """
    is_creation = F.col(ACCOUNT_STATUS) == "created"
    event_micros = F.coalesce(F.unix_micros("event_ts"), F.lit(MIN_TIME_SENTINEL))
    accounts = history.groupBy(ACCOUNT_ID).agg(
        F.count_if(is_creation).alias("creations"),
        F.min(event_micros)
        .eqNullSafe(F.min(F.when(is_creation, event_micros)))
        .alias("created_first"),
    )
    violations = F.concat(
        F.array_compact(F.array(F.nullif("creations", F.lit(1)).cast("string"))),
        all_matching_labels({"first_event_not_created": ~F.col("created_first")}),
    )
    return accounts.select(ACCOUNT_ID, F.explode(violations).alias("violation_type"))


def check_status_transitions(history: DataFrame) -> DataFrame:
    """Return the events with an invalid status transition, each with its previous event.

    The valid sequence is created, closed, reopened, closed and so on.
    """
    events = history.select(
        ACCOUNT_ID,
        "event_ts",
        ACCOUNT_STATUS,
        label_rank(ACCOUNT_STATUS, STATUSES).alias("rank"),
    )
    with_previous = with_running_aggregates(
        events,
        [ACCOUNT_ID],
        slice_by=epoch_hours("event_ts"),
        refine_by=F.unix_micros("event_ts"),
        order_by=["event_ts", "rank"],
        previous=RunningAggregate(F.max, F.struct("event_ts", "rank", ACCOUNT_STATUS)),
    )
    previous_status = F.col(f"previous.{ACCOUNT_STATUS}")
    expected_status = (
        F.when(previous_status.isNull(), "created")
        .when(previous_status == "closed", "reopened")
        .otherwise("closed")
    )
    return with_previous.filter(F.col(ACCOUNT_STATUS) != expected_status).select(
        ACCOUNT_ID,
        "event_ts",
        ACCOUNT_STATUS,
        previous_status.alias("previous_status"),
        F.col("previous.event_ts").alias("previous_ts"),
    )


def check_accounts_covered(history: DataFrame, target: DataFrame) -> DataFrame:
    """Return the accounts that start a period but are not in `target`, usually the dimension."""
    starts_by_account = build_expected_periods(history).groupBy(ACCOUNT_ID)
    summary = starts_by_account.agg(
        F.count("*").alias("start_events"),
        F.min("valid_from_at").alias("first_start_at"),
    )
    return summary.join(target.select(ACCOUNT_ID).distinct(), ACCOUNT_ID, "left_anti")


def reconcile_period_counts(dim: DataFrame, history: DataFrame) -> DataFrame:
    """Compare dimension rows with expected periods, in total and for each mismatched account.

    The total alone is not enough, because missing and extra rows can cancel out.
    """
    expected = build_expected_periods(history)
    per_account = check_row_counts(dim, expected, [ACCOUNT_ID]).withColumn(
        "grain", F.lit("account")
    )
    total = compare_row_counts(dim, expected).withColumn("grain", F.lit("total"))
    return union_all([per_account, total]).select(
        "grain",
        ACCOUNT_ID,
        F.col("row_count").alias("dimension_rows"),
        F.col("other_row_count").alias("expected_rows"),
        (F.col("row_count") - F.col("other_row_count")).alias("difference"),
    )

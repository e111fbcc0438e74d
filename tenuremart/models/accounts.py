"""The SCD Type 2 account dimension: one row for each period in which an account was open.

The dimension reflects its sources without cleaning them. Two starts with no close in between
produce overlapping periods, and an account created twice has every period duplicated. The data
quality checks report both cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    NOT_INFORMED,
    ACCOUNT_STATUS,
    ACCOUNT_TYPE,
    USER_ID,
)
from tenuremart.functions.keys import account_key
from tenuremart.models.history import lifecycle_events
from tenuremart.models.staging import stage_created
from tenuremart.operators.as_of import find_next_match
from tenuremart.operators.fan_out import join_many_to_many
from tenuremart.operators.rows import ROW_WEIGHT, join_skewed, deduplicate_by_min
from tenuremart.sources.logs import CREATED, AccountLogs


def build_active_periods(events: DataFrame) -> DataFrame:
    """Pair each distinct start of an account with its earliest strictly later close, or null."""
    valid_events = events.filter(F.isnotnull(ACCOUNT_ID))
    periods = find_next_match(
        valid_events,
        ACCOUNT_ID,
        "event_ts",
        F.col(ACCOUNT_STATUS) == "closed",
        inclusive=False,
    )
    return periods.toDF(ACCOUNT_ID, "valid_from_at", "valid_to_at")


def holders(creations: DataFrame) -> DataFrame:
    """Drop the timestamp from staged creations and fill a null user or type with a placeholder."""
    return _fill_missing_attributes(creations).drop("created_ts")


def dimension_rows(enriched_periods: DataFrame, *extra_cols: str) -> DataFrame:
    """Project periods that already have a user and account type onto the dimension schema."""
    return enriched_periods.select(
        account_key(ACCOUNT_ID, "valid_from_at").alias("account_sk"),
        ACCOUNT_ID,
        USER_ID,
        ACCOUNT_TYPE,
        F.isnull("valid_to_at").alias("is_current"),
        F.to_date("valid_from_at").alias("valid_from_date"),
        F.to_date("valid_to_at").alias("valid_to_date"),
        "valid_from_at",
        "valid_to_at",
        *extra_cols,
    )


def dim_account(history: DataFrame) -> DataFrame:
    """The dimension of a status history. An account that was never created has no rows."""
    return _build_full_dimension(
        history, history.filter(F.col(ACCOUNT_STATUS) == "created")
    )


def build_dimension_from_logs(logs: AccountLogs) -> DataFrame:
    """Build the dimension directly from the raw logs. Only creation events need staging."""
    return _build_full_dimension(lifecycle_events(logs), stage_created(logs[CREATED]))


def build_compact_dimension(logs: AccountLogs, by: Sequence[str] = ()) -> DataFrame:
    """Build the dimension with one row per period, or per period and value of the `by` columns.

    Each row has the minimum (user, type), and `ROW_WEIGHT` holds the number of full dimension rows
    it represents. Counts and lookups give the same results without the periods-by-creations fan-out.
    """
    creations = (
        holders(stage_created(logs[CREATED]))
        .groupBy(ACCOUNT_ID, *by)
        .agg(
            F.min(F.struct(USER_ID, ACCOUNT_TYPE)).alias("least"),
            F.count("*").alias(ROW_WEIGHT),
        )
        .select(ACCOUNT_ID, "least.*", ROW_WEIGHT)
    )
    periods = build_active_periods(lifecycle_events(logs))
    return dimension_rows(
        join_skewed(periods, creations, [ACCOUNT_ID], "inner"), ROW_WEIGHT
    )


def build_repaired_dimension(logs: AccountLogs) -> DataFrame:
    """Build a dimension that covers the same time ranges, with no overlaps or duplicate keys.

    Overlapping periods always share an end, so they are merged into one with the earliest start;
    `merged_starts` counts them. User and type come from the account's earliest creation.
    """
    periods = (
        build_active_periods(lifecycle_events(logs))
        .filter(F.isnotnull("valid_from_at"))
        .groupBy(ACCOUNT_ID, "valid_to_at")
        .agg(
            F.min("valid_from_at").alias("valid_from_at"),
            F.count("*").alias("merged_starts"),
        )
    )
    first_creations = deduplicate_by_min(
        logs[CREATED], [ACCOUNT_ID], order_by=["created_ts", USER_ID, ACCOUNT_TYPE]
    )
    enriched_periods = join_skewed(
        periods, holders(first_creations), [ACCOUNT_ID], "inner"
    )
    return dimension_rows(enriched_periods, "merged_starts")


def _build_full_dimension(events: DataFrame, creations: DataFrame) -> DataFrame:
    """Join each period to every creation of its account, spreading skewed accounts across tasks."""
    status = F.col(ACCOUNT_STATUS)
    key_counts = events.filter(status != "closed").groupBy(ACCOUNT_ID)
    key_counts = key_counts.agg(F.count("*"), F.count_if(status == "created"))
    return dimension_rows(
        join_many_to_many(
            build_active_periods(events),
            _fill_missing_attributes(creations),
            ACCOUNT_ID,
            key_counts,
        )
    )


def _fill_missing_attributes(creations: DataFrame) -> DataFrame:
    return creations.fillna(NOT_INFORMED, subset=[USER_ID, ACCOUNT_TYPE])

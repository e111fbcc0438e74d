"""Staging models: select each raw log's declared columns and deduplicate by key.

Nulls compare as equal and are retained so that data quality checks can detect them. Every
deduplication is an aggregation, so duplicates are collapsed map-side before the shuffle.
"""

from pyspark.sql import DataFrame

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, ACCOUNT_TYPE, USER_ID
from tenuremart.operators import day_sets
from tenuremart.operators.rows import deduplicate_by_min


def stage_created(created: DataFrame) -> DataFrame:
    """Deduplicate by account and creation time, keeping the lowest user ID, then account type."""
    deduplicated = deduplicate_by_min(
        created, [ACCOUNT_ID, "created_ts"], order_by=[USER_ID, ACCOUNT_TYPE]
    )
    return deduplicated.select(ACCOUNT_ID, USER_ID, ACCOUNT_TYPE, "created_ts")


def stage_closed(closed: DataFrame) -> DataFrame:
    """Deduplicate by account and closure time."""
    return closed.select(ACCOUNT_ID, "closed_ts").distinct()


def stage_reopened(reopened: DataFrame) -> DataFrame:
    """Deduplicate by account and reopening time."""
    return reopened.select(ACCOUNT_ID, "reopened_ts").distinct()


def stage_transactions(transactions: DataFrame, *, arranged: bool = False) -> DataFrame:
    """Deduplicate by date and account, keeping the maximum because the counts are cumulative.

    If `arranged` is true, the rows are clustered for a date-partitioned write.
    """
    return day_sets.max_per_day(
        transactions, [ACCOUNT_ID], "date", TRANSACTION_COUNT, arranged=arranged
    )

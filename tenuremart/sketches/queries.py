"""Approximate queries that run directly on a directory of raw logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenuremart.defaults import AS_OF
from tenuremart.models.activity import build_activity_from_logs
from tenuremart.sketches import distinct_users, membership, volumes
from tenuremart.sources.logs import CREATED, TRANSACTIONS, AccountLogs
from tenuremart.sources.tables import Warehouse


def approx_rolling_active_users(
    spark: SparkSession,
    source_dir: str,
    windows: Sequence[int] = (1, 7, 28, 90),
    as_of: date = AS_OF,
) -> DataFrame:
    """Store daily active user sketches and use them to estimate trailing-window counts."""
    activity_df = build_activity_from_logs(AccountLogs.at(spark, source_dir))
    table = distinct_users.add_to_daily_sketches(activity_df, Warehouse.scratch(spark))
    return distinct_users.estimate_trailing_active_users(table.read(), windows, as_of)


def approx_month_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the active user overlap for each pair of months, without a user-level self-join."""
    activity_df = build_activity_from_logs(AccountLogs.at(spark, source_dir))
    table = distinct_users.add_to_monthly_sketches(
        activity_df, Warehouse.scratch(spark)
    )
    return distinct_users.estimate_month_overlaps(table.read())


def approx_usage_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of monthly transactions per account."""
    return volumes.estimate_monthly_usage_quantiles(
        TRANSACTIONS.read(spark, source_dir)
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy-hitter accounts and users in the raw logs, without counting every id."""
    return volumes.heavy_keys(AccountLogs.at(spark, source_dir))


def approx_unknown_account_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts with transactions but no creation event, using a stored Bloom filter."""
    logs = AccountLogs.at(spark, source_dir)
    bloom_table = membership.write_known_accounts_filter(
        logs[CREATED], Warehouse.scratch(spark)
    )
    return membership.find_unknown_accounts(logs[TRANSACTIONS], bloom_table.read())

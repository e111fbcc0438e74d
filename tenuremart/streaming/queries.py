"""Entry points that replay raw sources through each streaming job into a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenuremart.defaults import AS_OF
from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.relations import DIM_ACCOUNT
from tenuremart.sources.logs import AccountLogs
from tenuremart.sources.tables import Warehouse
from tenuremart.streaming import lifecycle, routing, transactions
from tenuremart.streaming.runner import replay


def stream_lifecycle_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the three lifecycle streams into one deduplicated event timeline."""
    return replay(lifecycle.create_timeline_job(), source_dir, Warehouse.scratch(spark))


def stream_account_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain account periods, updating them when events arrive out of order."""
    return replay(
        lifecycle.create_account_periods_job(), source_dir, Warehouse.scratch(spark)
    )


def stream_open_user_counts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Maintain the daily count of users with an open account."""
    return replay(
        lifecycle.open_user_counts_job(as_of), source_dir, Warehouse.scratch(spark)
    )


def stream_quick_reopens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match close and reopen events to flag closes followed by a reopen within seven days."""
    return replay(
        lifecycle.create_quick_reopens_job(), source_dir, Warehouse.scratch(spark)
    )


def stream_transactions_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert a stream of running counts into the transaction staging table."""
    return replay(
        transactions.create_staged_counts_job(), source_dir, Warehouse.scratch(spark)
    )


def stream_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain daily and seven-day active users from the stream and the account dimension."""
    warehouse = Warehouse.scratch(spark)
    warehouse[DIM_ACCOUNT].replace(
        build_dimension_from_logs(AccountLogs.at(spark, source_dir))
    )
    return replay(transactions.create_active_users_job(), source_dir, warehouse)


def stream_activity_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track the contiguous periods in which each account is seven-day active."""
    return replay(
        transactions.build_activity_spells_job(), source_dir, Warehouse.scratch(spark)
    )


def stream_feed_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the incoming feed, routing invalid and overly late records separately."""
    return replay(
        routing.create_feed_routing_job(), source_dir, Warehouse.scratch(spark)
    )

"""Standalone jobs for the core models. Each reads the raw logs, writes a model and reads it back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenuremart.defaults import AS_OF
from tenuremart.models import activity, open_users, relations, staging
from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.coverage import build_coverage_from_logs
from tenuremart.models.history import (
    build_expected_periods,
    build_history_from_logs,
    start_events,
)
from tenuremart.models.metrics import build_metrics_from_logs
from tenuremart.sources.logs import CLOSED, CREATED, REOPENED, TRANSACTIONS, AccountLogs
from tenuremart.sources.relation import Relation
from tenuremart.sources.tables import Warehouse


def write_and_read_back(
    relation: Relation, df: DataFrame, *, arranged: bool = False
) -> DataFrame:
    """Write `df` as `relation` to a new scratch warehouse and read it back."""
    table = Warehouse.scratch(df.sparkSession)[relation].replace(df, arranged=arranged)
    return table.read().select(*relation.schema.names)


def stage_accounts_created(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the creation log, with one row per account and creation time."""
    return write_and_read_back(
        relations.STG_CREATED, staging.stage_created(CREATED.read(spark, source_dir))
    )


def stage_accounts_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the closure log, with one row per account and closure time."""
    return write_and_read_back(
        relations.STG_CLOSED, staging.stage_closed(CLOSED.read(spark, source_dir))
    )


def stage_accounts_reopened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the reopening log, with one row per account and reopening time."""
    return write_and_read_back(
        relations.STG_REOPENED, staging.stage_reopened(REOPENED.read(spark, source_dir))
    )


def stage_account_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the transaction counts partitioned by date, keeping the maximum per day and account."""
    staged_df = staging.stage_transactions(
        TRANSACTIONS.read(spark, source_dir), arranged=True
    )
    return write_and_read_back(relations.STG_TRANSACTIONS, staged_df, arranged=True)


def account_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the three staged lifecycle logs into a single status history."""
    return write_and_read_back(
        relations.INT_HISTORY,
        build_history_from_logs(AccountLogs.at(spark, source_dir)),
    )


def expected_periods_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the period starts derived from the logs as a temporary view and return it."""
    view_name = relations.INT_EXPECTED_PERIODS.name
    build_expected_periods(
        start_events(AccountLogs.at(spark, source_dir))
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def dim_account_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 account dimension, with one row per open period."""
    return write_and_read_back(
        relations.DIM_ACCOUNT,
        build_dimension_from_logs(AccountLogs.at(spark, source_dir)),
    )


def user_activity_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reduce transaction counts to the days on which each user was active on an open account."""
    logs = AccountLogs.at(spark, source_dir)
    df = activity.build_user_activity_daily(
        logs[TRANSACTIONS], build_coverage_from_logs(logs), arranged=True
    )
    return write_and_read_back(relations.INT_ACTIVITY, df, arranged=True)


def open_users_daily(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Expand account periods into one row per day and user with an open account."""
    coverage = build_coverage_from_logs(AccountLogs.at(spark, source_dir))
    df = open_users.build_open_users_daily(coverage, as_of, arranged=True)
    return write_and_read_back(
        relations.INT_OPEN_USERS, relations.written_on(df, as_of), arranged=True
    )


def user_metrics_daily(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the daily fact table with the seven-day active rate."""
    df = build_metrics_from_logs(AccountLogs.at(spark, source_dir), as_of)
    return write_and_read_back(relations.FCT_METRICS, relations.written_on(df, as_of))

"""End-to-end runs of the maintenance jobs, each in a new scratch warehouse.

The logs record when each row was loaded, so a job can be replayed as of an earlier date. This
shows how a refresh schedule affects the results before it is deployed to production.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY
from tenuremart.defaults import AS_OF, WEEK
from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.coverage import (
    build_coverage_from_dimension,
    build_coverage_from_logs,
)
from tenuremart.models.metrics import build_metrics_from_logs, build_user_metrics_daily
from tenuremart.models.relations import (
    DIM_ACCOUNT,
    FCT_METRICS,
    INT_OPEN_USERS,
    written_on,
)
from tenuremart.operators.rows import union_all
from tenuremart.plans import merges, publishing, snapshots
from tenuremart.plans.backfill import backfill, backfill_gaps
from tenuremart.plans.refresh import (
    OPEN_USERS_REPAIR_DAYS,
    record_missing_days,
    refresh_open_users,
)
from tenuremart.quality.metrics import compute_metric_drift
from tenuremart.quality.report import read_report
from tenuremart.session import materialize
from tenuremart.sources.catalog import Catalog
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs
from tenuremart.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)

# A schedule with a seven-week pause, which is longer than both repair windows.
PAUSED_SCHEDULE = tuple(AS_OF - weeks * WEEK for weeks in (12, 11, 4, 2, 0))
MONTH_ENDS = (
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
)


def with_refreshed_flag(table: Table, as_of: date) -> DataFrame:
    """Read an incremental table and flag the rows written by the `as_of` run as `refreshed`."""
    return (
        table.read()
        .withColumn("refreshed", F.col("written_on") == as_of)
        .drop("written_on")
    )


def publish_documented_marts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the dimension and fact tables to the catalog and return their descriptions."""
    logs = AccountLogs.at(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    dim_df = warehouse[DIM_ACCOUNT].replace(build_dimension_from_logs(logs)).read()
    fact_df = build_user_metrics_daily(
        logs[TRANSACTIONS], build_coverage_from_dimension(dim_df), as_of
    )
    warehouse[FCT_METRICS].replace(written_on(fact_df, as_of))
    catalog = Catalog(warehouse)
    marts = (DIM_ACCOUNT, FCT_METRICS)
    for mart in marts:
        catalog.publish_table(mart)
    return union_all(catalog.describe(mart) for mart in marts)


def open_users_refresh(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build open users as of a week earlier, then upsert the repair window."""
    table = _build_and_refresh_open_users(
        spark, source_dir, as_of, replace_window=False
    )
    return with_refreshed_flag(table, as_of)


def open_users_replace_window(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build open users as of a week earlier, then overwrite the repair window to drop stale rows."""
    table = _build_and_refresh_open_users(spark, source_dir, as_of, replace_window=True)
    return table.read().drop("written_on")


def transactions_upsert(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the transaction counts as of a week earlier, then upsert the later loads by key."""
    logs = AccountLogs.at(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    prev_as_of = as_of - WEEK
    merges.merge_transactions(
        logs.loaded_by(prev_as_of)[TRANSACTIONS], warehouse, prev_as_of
    )
    merges.merge_transactions(
        logs.loaded_after(prev_as_of)[TRANSACTIONS], warehouse, as_of
    )
    return merges.get_merge_outcomes(warehouse, as_of)


def dim_account_merge(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the dimension as of a week earlier, merge the later events and return the changes."""
    logs = AccountLogs.at(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    prev_as_of = as_of - WEEK
    warehouse[merges.MERGED_DIMENSION].replace(
        build_dimension_from_logs(logs.loaded_by(prev_as_of))
    )
    return merges.merge_dimension(
        logs, warehouse, loaded_after=prev_as_of, merged_on=as_of
    )


def dim_account_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish valid accounts and quarantine the rest with a rejection reason."""
    return publishing.publish_valid_accounts(
        AccountLogs.at(spark, source_dir), Warehouse.scratch(spark)
    )


def dim_account_repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a repaired dimension whose invariants hold even for invalid lifecycles."""
    logs = AccountLogs.at(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    return publishing.publish_repaired_dimension(logs, warehouse).read()


def account_snapshots(
    spark: SparkSession, source_dir: str, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Merge a snapshot of the account states for each of `days` into an SCD Type 2 table."""
    logs = AccountLogs.at(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    for day in days:
        snapshots.merge_snapshot(
            snapshots.get_account_states(logs, day), warehouse, day
        )
    return warehouse[snapshots.ACCOUNT_SNAPSHOTS].read()


def _build_and_refresh_open_users(
    spark: SparkSession, source_dir: str, as_of: date, replace_window: bool
) -> Table:
    logs = AccountLogs.at(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    prev_as_of = as_of - WEEK
    refresh_open_users(
        build_coverage_from_logs(logs.loaded_by(prev_as_of)), warehouse, prev_as_of
    )
    refresh_open_users(
        build_coverage_from_logs(logs), warehouse, as_of, replace_window=replace_window
    )
    return warehouse[INT_OPEN_USERS]

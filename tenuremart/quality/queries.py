"""Checks, monitors and diagnostics that run directly on a directory of raw logs."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.columns import ACCEPTED_TYPES, ACCOUNT_ID, DATE_DAY, ACCOUNT_TYPE
from tenuremart.defaults import AS_OF
from tenuremart.models.accounts import (
    build_compact_dimension,
    build_dimension_from_logs,
)
from tenuremart.models.calendar import dim_date
from tenuremart.models.history import (
    build_history_from_logs,
    lifecycle_events,
    start_events,
)
from tenuremart.models.metrics import build_metrics_from_logs
from tenuremart.models.relations import DIM_ACCOUNT
from tenuremart.models.staging import stage_transactions
from tenuremart.operators.rows import ROW_WEIGHT, union_all
from tenuremart.quality import (
    diagnostics,
    generic,
    lifecycle,
    metrics,
    periods,
    raw_logs,
    restatements,
)
from tenuremart.session import materialize
from tenuremart.sources.logs import CLOSED, CREATED, REOPENED, TRANSACTIONS, AccountLogs

END_OF_AS_OF_DAY = datetime.combine(AS_OF + timedelta(days=1), time.min, UTC)


def check_source_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the raw lifecycle rows with a null in a required column."""
    return raw_logs.find_missing_values(AccountLogs.at(spark, source_dir))


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in the raw logs, distinguishing exact duplicates from conflicts."""
    return raw_logs.find_duplicate_keys(AccountLogs.at(spark, source_dir))


def check_unique_account_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the surrogate keys that occur more than once in the account dimension."""
    return generic.check_unique(
        build_compact_dimension(AccountLogs.at(spark, source_dir)), "account_sk"
    )


def check_accepted_values(
    spark: SparkSession, source_dir: str, accepted: Collection[str] = ACCEPTED_TYPES
) -> DataFrame:
    """List the account types in the dimension that are not in `accepted`."""
    dim = build_compact_dimension(AccountLogs.at(spark, source_dir), by=[ACCOUNT_TYPE])
    return generic.check_accepted_values(dim, ACCOUNT_TYPE, accepted)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the accounts that were never created, and the dimension values without a parent."""
    logs = AccountLogs.at(spark, source_dir)
    dim = build_compact_dimension(logs)
    relationships = [
        (log.name, logs[log], ACCOUNT_ID, logs[CREATED], ACCOUNT_ID)
        for log in (CLOSED, REOPENED, TRANSACTIONS)
    ]
    relationships.append(
        (DIM_ACCOUNT.name, dim, ACCOUNT_ID, lifecycle_events(logs), ACCOUNT_ID)
    )
    relationships.append(
        (DIM_ACCOUNT.name, dim, "valid_from_date", dim_date(spark), DATE_DAY)
    )
    return union_all(
        generic.check_relationships(child, column, parent, parent_column).select(
            F.lit(name).alias("child_relation"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
            "row_count",
        )
        for name, child, column, parent, parent_column in relationships
    )


def check_one_created_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the accounts without exactly one creation, or whose first event is not the creation."""
    return lifecycle.check_one_created_first(
        build_history_from_logs(AccountLogs.at(spark, source_dir))
    )


def check_alternation(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the events that violate the sequence created, closed, reopened, closed and so on."""
    return lifecycle.check_status_transitions(
        build_history_from_logs(AccountLogs.at(spark, source_dir))
    )


def check_one_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the accounts with more than one current row in the dimension."""
    return periods.check_one_current(
        build_compact_dimension(AccountLogs.at(spark, source_dir))
    )


def check_no_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dimension rows whose period is reversed or overlaps another for the same account."""
    dim = build_compact_dimension(AccountLogs.at(spark, source_dir)).select(
        *periods.PERIOD_COLUMNS, ROW_WEIGHT
    )
    return periods.check_no_overlap(materialize(dim, "periods"))


def check_metric_bounds(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List the days with an out-of-bounds or missing rate, or more active than open users."""
    return metrics.check_metric_bounds(
        build_metrics_from_logs(AccountLogs.at(spark, source_dir), as_of)
    )


def check_accounts_covered(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the accounts that start a period but are dropped because they have no creation event."""
    logs = AccountLogs.at(spark, source_dir)
    return lifecycle.check_accounts_covered(start_events(logs), logs[CREATED])


def check_period_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the dimension's row count with the expected periods, in total and per account."""
    logs = AccountLogs.at(spark, source_dir)
    return lifecycle.reconcile_period_counts(
        build_compact_dimension(logs), start_events(logs)
    )


def source_freshness(
    spark: SparkSession, source_dir: str, checked_at: datetime = END_OF_AS_OF_DAY
) -> DataFrame:
    """Report each log's freshness, and whether future-dated rows mask its real age."""
    return raw_logs.compute_source_freshness(
        AccountLogs.at(spark, source_dir), checked_at
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how late each log's events arrive, to size the repair windows."""
    return raw_logs.profile_late_arrivals(AccountLogs.at(spark, source_dir))


def load_volume_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag daily loads that are missing, or unusually small or large versus the previous week."""
    return raw_logs.classify_load_volumes(AccountLogs.at(spark, source_dir))


def metric_restatements(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Show each day's active users as first reported, after the repair window and as known now."""
    return restatements.compute_metric_restatements(
        AccountLogs.at(spark, source_dir), as_of
    )


def current_count_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the accounts with zero or multiple current rows."""
    return diagnostics.summarize_current_counts(
        build_compact_dimension(AccountLogs.at(spark, source_dir))
    )


def account_type_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the dimension's rows per account type, to show which values occur in the data."""
    dim = build_compact_dimension(AccountLogs.at(spark, source_dir), by=[ACCOUNT_TYPE])
    return diagnostics.count_value_frequencies(dim, ACCOUNT_TYPE)


def suspect_account_traces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show the timeline of events and periods for every account with multiple current rows."""
    logs = AccountLogs.at(spark, source_dir)
    dim = materialize(build_dimension_from_logs(logs), "dimension")
    return diagnostics.trace_accounts(
        build_history_from_logs(logs), dim, periods.check_one_current(dim)
    )


def dropped_transactions_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the staged transaction counts silently excluded from user activity, with the reason."""
    logs = AccountLogs.at(spark, source_dir)
    staged = stage_transactions(logs[TRANSACTIONS])
    return diagnostics.find_dropped_transactions(staged, build_compact_dimension(logs))

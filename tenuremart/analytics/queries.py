"""Analytics queries that run directly on a directory of raw logs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenuremart.analytics import accounts, cohorts, engagement, links
from tenuremart.columns import ACCOUNT_TYPE, USER_ID
from tenuremart.defaults import AS_OF
from tenuremart.models import lookups
from tenuremart.models.accounts import (
    build_active_periods,
    build_compact_dimension,
    build_dimension_from_logs,
)
from tenuremart.models.activity import active_days, build_activity_from_logs
from tenuremart.models.calendar import dim_date
from tenuremart.models.coverage import Coverage, build_coverage_from_logs
from tenuremart.models.history import lifecycle_events
from tenuremart.models.metrics import build_metrics_from_logs
from tenuremart.models.queries import write_and_read_back
from tenuremart.models.relations import STG_TRANSACTIONS
from tenuremart.models.staging import stage_created, stage_transactions
from tenuremart.models.users import dim_user
from tenuremart.session import materialize
from tenuremart.sources.logs import CREATED, LOOKUPS, TRANSACTIONS, AccountLogs
from tenuremart.sources.relation import Relation

DIM_USER = Relation(
    "mrt",
    "dim_user",
    "One row per user, summing up their accounts and activity.",
    f"{USER_ID} string, user_sk string, accounts bigint, current_accounts bigint, "
    "first_opened_at timestamp, last_closed_at timestamp, "
    "first_active_date date, last_active_date date, active_days bigint",
    key=(USER_ID,),
)
FCT_TRANSACTIONS = replace(
    STG_TRANSACTIONS,
    layer="mrt",
    name="fct_account_transactions",
    description="Daily transaction counts with the key of the account period that covers the day.",
    columns=f"{STG_TRANSACTIONS.columns}, account_sk string, valid_from_at timestamp",
)
AGG_ACTIVE_USERS = Relation(
    "mrt",
    "agg_active_users",
    "Distinct active and open users per week, month, quarter and year.",
    "grain string, unit_start date, active_users bigint, open_users bigint, "
    "active_user_days bigint, active_rate double",
    key=("grain", "unit_start"),
)


def accounts_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the account version that was valid at each request's timestamp."""
    requests = LOOKUPS.read(spark, source_dir).distinct()
    dim = materialize(
        build_compact_dimension(AccountLogs.at(spark, source_dir)), "dimension"
    )
    return lookups.join_accounts_as_of(requests, dim, "lookup_ts")


def current_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the currently open account versions, with owner and account type."""
    return lookups.current_accounts(
        build_dimension_from_logs(AccountLogs.at(spark, source_dir))
    )


def periods_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add calendar attributes for the open and close dates to each account period."""
    return lookups.join_periods_to_calendar(
        build_dimension_from_logs(AccountLogs.at(spark, source_dir)), dim_date(spark)
    )


def dim_user_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write a user dimension that summarizes each user's accounts and activity."""
    logs = AccountLogs.at(spark, source_dir)
    periods = build_active_periods(lifecycle_events(logs))
    creation_events = stage_created(logs[CREATED])
    return write_and_read_back(
        DIM_USER, dim_user(periods, creation_events, build_activity_from_logs(logs))
    )


def transactions_with_account_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a transaction fact table with the surrogate key of the account version valid each day."""
    logs = AccountLogs.at(spark, source_dir)
    staged = stage_transactions(logs[TRANSACTIONS])
    return write_and_read_back(
        FCT_TRANSACTIONS,
        lookups.with_account_key(staged, build_compact_dimension(logs)),
    )


def user_open_spans(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge each user's periods into contiguous spans, a compact form of the open-users table."""
    return accounts.user_open_spans(
        build_coverage_from_logs(AccountLogs.at(spark, source_dir)), as_of
    )


def account_flows_daily(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count open, gained and lost accounts per account type and day."""
    return accounts.compute_account_flows(
        build_coverage_from_logs(AccountLogs.at(spark, source_dir)), as_of
    )


def account_survival_curve(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the survival curve per account type, treating open periods as right-censored."""
    periods = build_compact_dimension(
        AccountLogs.at(spark, source_dir), by=[ACCOUNT_TYPE]
    )
    return accounts.compute_survival_curve(periods, as_of)


def dormant_accounts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find accounts that stayed open but had no transactions in the last 90 days."""
    logs = AccountLogs.at(spark, source_dir)
    return accounts.find_dormant_accounts(
        logs[TRANSACTIONS], build_compact_dimension(logs), as_of
    )


def user_metrics_eligible_only(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the active rate, counting only active users who still have an open account."""
    return engagement.compute_eligible_only_metrics(
        *_load_transactions_and_coverage(spark, source_dir), as_of
    )


def rolling_active_windows(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count exact distinct active users over trailing windows of 1, 7, 28 and 90 days."""
    return engagement.compute_rolling_active_users(
        build_activity_from_logs(AccountLogs.at(spark, source_dir)), as_of
    )


def active_rate_by_account_type(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down the daily user metrics by account type."""
    transactions, coverage = _load_transactions_and_coverage(spark, source_dir)
    return engagement.compute_metrics_by_account_type(transactions, coverage, as_of)


def active_rate_by_signup_cohort(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the seven-day active rate for each monthly signup cohort."""
    transactions, coverage = _load_transactions_and_coverage(spark, source_dir)
    return engagement.compute_metrics_by_signup_cohort(transactions, coverage, as_of)


def active_users_calendar_rollup(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write an aggregate table of active and open users per week, month, quarter and year."""
    transactions, coverage = _load_transactions_and_coverage(spark, source_dir)
    return write_and_read_back(
        AGG_ACTIVE_USERS,
        engagement.compute_calendar_rollup(transactions, coverage, as_of),
    )


def metrics_prior_year(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each day's seven-day active users and rate with the same weekday a year earlier."""
    return engagement.compare_to_prior_year(
        build_metrics_from_logs(AccountLogs.at(spark, source_dir), as_of)
    )


def cohort_retention_monthly(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the share of each monthly signup cohort that is active in each month since signup."""
    transactions, coverage = _load_transactions_and_coverage(spark, source_dir)
    return cohorts.compute_monthly_retention(
        active_days(transactions, coverage), coverage, as_of
    )


def growth_accounting_weekly(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Split the weekly change in active users into new, retained, returning and lapsed users."""
    return cohorts.compute_weekly_growth(
        build_activity_from_logs(AccountLogs.at(spark, source_dir)), as_of
    )


def engagement_state_projection(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project active, idle and closed users 26 weeks ahead from observed weekly transitions."""
    user_masks = engagement.build_user_month_masks(
        *_load_transactions_and_coverage(spark, source_dir), as_of
    )
    return cohorts.project_states(cohorts.count_weekly_transitions(user_masks, as_of))


def linked_user_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group users who are linked, directly or transitively, by shared accounts."""
    return links.group_linked_users(CREATED.read(spark, source_dir))


def _load_transactions_and_coverage(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, Coverage]:
    logs = AccountLogs.at(spark, source_dir)
    return logs[TRANSACTIONS], build_coverage_from_logs(logs)

"""Write-audit-publish (WAP): publish a dimension only after it passes its data quality checks."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCEPTED_TYPES, ACCOUNT_ID, ACCOUNT_STATUS, ACCOUNT_TYPE
from tenuremart.functions.labels import first_matching_label
from tenuremart.models.accounts import dim_account, build_repaired_dimension
from tenuremart.models.history import build_history_from_logs
from tenuremart.models.relations import DIM_ACCOUNT, INT_HISTORY
from tenuremart.quality import report
from tenuremart.session import run_concurrently, materialized
from tenuremart.sources.logs import AccountLogs
from tenuremart.sources.relation import Relation
from tenuremart.sources.tables import Table, Warehouse

VALID_DIMENSION = replace(
    DIM_ACCOUNT,
    name="dim_account_sound",
    description="The account dimension without the accounts that are in quarantine.",
)
REPAIRED_DIMENSION = replace(
    DIM_ACCOUNT,
    name="dim_account_repaired",
    description="The account dimension with overlapping periods merged and one holder per account.",
    columns=f"{DIM_ACCOUNT.columns}, merged_starts bigint",
)
ACCOUNT_AUDIT_RESULTS = Relation(
    "audit",
    "account_verdicts",
    "For each account, whether it was published, and the reason if it was not.",
    f"{ACCOUNT_ID} string, published boolean, reason string, dimension_rows bigint",
    key=(ACCOUNT_ID,),
)
QUARANTINED_EVENTS = Relation(
    "quarantine",
    "account_events",
    "The events of unpublished accounts, and those that name no account.",
    f"{INT_HISTORY.columns}, reason string",
)
QUARANTINED_PERIODS = Relation(
    "quarantine",
    "account_periods",
    "The dimension rows of unpublished accounts.",
    f"{DIM_ACCOUNT.columns}, reason string",
)


class AuditFailedError(RuntimeError):
    """Raised when staged data fails its checks. The published table is left unchanged."""


def write_audit_publish(
    df: DataFrame, table: Table, checks: Collection[report.Check]
) -> Table:
    """Stage `df`, run `checks` on it, and overwrite `table` only if they all pass."""
    with materialized(df) as staged_df:
        results = report.run_checks(table.spark, lambda _: staged_df, checks)
        if failures := [result for result in results if not result.passed]:
            raise AuditFailedError(
                f"{table.relation.name} was not published: {failures}"
            )
        return table.replace(staged_df)


def publish_repaired_dimension(logs: AccountLogs, warehouse: Warehouse) -> Table:
    """Publish all accounts, repairing the periods of those with invalid lifecycles."""
    checks = report.period_invariant_checks(REPAIRED_DIMENSION.name)
    return write_audit_publish(
        build_repaired_dimension(logs), warehouse[REPAIRED_DIMENSION], checks
    )


def publish_valid_accounts(logs: AccountLogs, warehouse: Warehouse) -> DataFrame:
    """Publish accounts with valid lifecycles, quarantine the rest and return the audit results."""
    with (
        materialized(build_history_from_logs(logs)) as history_df,
        materialized(dim_account(history_df)) as dim_df,
        materialized(account_verdicts(history_df, dim_df)) as audit_df,
    ):
        _publish_or_quarantine(history_df, dim_df, audit_df, warehouse)
    return warehouse[ACCOUNT_AUDIT_RESULTS].read()


def _publish_or_quarantine(
    history_df: DataFrame, dim_df: DataFrame, audit_df: DataFrame, warehouse: Warehouse
) -> None:
    rejected_df = audit_df.filter(~F.col("published")).select(ACCOUNT_ID, "reason")

    table_name = VALID_DIMENSION.name
    checks = [
        *report.period_invariant_checks(table_name),
        report.accepted_types_check(table_name),
    ]
    write_audit_publish(
        dim_df.join(rejected_df, ACCOUNT_ID, "left_anti"),
        warehouse[VALID_DIMENSION],
        checks,
    )

    reason = F.when(F.isnull(ACCOUNT_ID), "null_account").otherwise(F.col("reason"))
    events_df = history_df.join(rejected_df, ACCOUNT_ID, "left").withColumn(
        "reason", reason
    )
    outputs = {
        QUARANTINED_EVENTS: events_df.filter(F.isnotnull("reason")),
        QUARANTINED_PERIODS: dim_df.join(rejected_df, ACCOUNT_ID),
        ACCOUNT_AUDIT_RESULTS: audit_df,
    }
    write_tasks = [
        partial(warehouse[relation].replace, df) for relation, df in outputs.items()
    ]
    run_concurrently(warehouse.spark, write_tasks)


def account_verdicts(history_df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Validate each account in the history and report its first rejection reason, if any."""
    is_creation = F.col(ACCOUNT_STATUS) == "created"
    created_at = F.min(F.when(is_creation, F.col("event_ts")))
    event_checks_df = (
        history_df.filter(F.isnotnull(ACCOUNT_ID))
        .groupBy(ACCOUNT_ID)
        .agg(
            F.bool_or(F.isnull("event_ts")).alias("null_time"),
            (F.count_if(is_creation) != 1).alias("created_count"),
            (F.min("event_ts") < created_at).alias("first_event"),
            F.bool_or(~F.col(ACCOUNT_TYPE).isin(*ACCEPTED_TYPES)).alias("account_type"),
        )
    )
    # Every period ends at the next close event, so two periods overlap if and only if they have
    # the same `valid_to_at`.
    period_checks_df = (
        dim_df.groupBy(ACCOUNT_ID, "valid_to_at")
        .count()
        .groupBy(ACCOUNT_ID)
        .agg(
            (F.max("count") > 1).alias("overlap"),
            F.sum("count").alias("dimension_rows"),
        )
    )
    violation_cols = (
        "null_time",
        "created_count",
        "first_event",
        "overlap",
        "account_type",
    )
    reason = first_matching_label({name: F.col(name) for name in violation_cols})
    return event_checks_df.join(period_checks_df, ACCOUNT_ID, "left").select(
        ACCOUNT_ID,
        reason.isNull().alias("published"),
        reason.alias("reason"),
        F.zeroifnull("dimension_rows").alias("dimension_rows"),
    )

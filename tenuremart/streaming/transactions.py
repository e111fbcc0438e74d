"""Streaming jobs that process transaction counts."""

from dataclasses import replace
from datetime import date
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    TRANSACTION_COUNT,
    DAILY_ACTIVE,
    DATE_DAY,
    SEVEN_DAY_ACTIVE,
    USER_ID,
)
from tenuremart.functions.dates import expand_months
from tenuremart.models.activity import used_days, attribute_activity_to_users
from tenuremart.models.coverage import Coverage, build_coverage_from_dimension
from tenuremart.models.metrics import WINDOW_DAYS, active_user_counts
from tenuremart.models.relations import DIM_ACCOUNT
from tenuremart.operators import day_sets
from tenuremart.operators.rows import union_all, union_and_repartition
from tenuremart.operators.spans import merge_spans
from tenuremart.session import materialized
from tenuremart.sources.logs import TRANSACTIONS
from tenuremart.sources.relation import HashPartitioning, DatePartitioning, Relation
from tenuremart.sources.tables import Table, Warehouse
from tenuremart.streaming.runner import StreamJob

TRANSACTION_COUNTS = Relation(
    "stream",
    "account_transactions",
    "The largest count reported for each date and account, and the number of reports.",
    f"date date, {ACCOUNT_ID} string, {TRANSACTION_COUNT} bigint, reports bigint",
    key=("date", ACCOUNT_ID),
    partitioning=DatePartitioning("date"),
    cluster_by=(ACCOUNT_ID,),
    audit_columns="batch_id bigint",
    stored_as="incremental",
)
ACTIVE_DAYS = Relation(
    "stream",
    "user_active_days",
    "The set of days on which each user was active, by month.",
    f"{USER_ID} string, month date, days bigint",
    key=(USER_ID, "month"),
    partitioning=DatePartitioning("month"),
    cluster_by=(USER_ID,),
    stored_as="incremental",
)
OPEN_INTERVALS = Relation(
    "stream",
    "account_open_runs",
    "The runs of open days of the dimension's accounts, for looking accounts up.",
    f"{ACCOUNT_ID} string, valid_from_date date, valid_to_date date",
    partitioning=HashPartitioning(ACCOUNT_ID),
    cluster_by=(ACCOUNT_ID,),
)
HOLDERS = replace(
    OPEN_INTERVALS,
    name="account_holders",
    description="The holders of the dimension's accounts, for looking accounts up.",
    columns=f"{ACCOUNT_ID} string, {USER_ID} string",
)
ACTIVE_COUNTS = Relation(
    "stream",
    "active_user_counts",
    "Daily and seven-day active users, for each day with activity in its last seven.",
    f"{DATE_DAY} date, {DAILY_ACTIVE} bigint, {SEVEN_DAY_ACTIVE} bigint",
    key=(DATE_DAY,),
    partitioning=DatePartitioning(DATE_DAY, "month"),
    stored_as="incremental",
)
USAGE_DAYS = Relation(
    "stream",
    "account_used_days",
    "The set of days on which each account had a positive count, by month.",
    f"{ACCOUNT_ID} string, month date, days bigint",
    key=(ACCOUNT_ID, "month"),
    partitioning=DatePartitioning("month"),
    cluster_by=(ACCOUNT_ID,),
    stored_as="incremental",
)
SPELLS = Relation(
    "stream",
    "activity_spells",
    "The runs of used dates in which an account stays seven-day active without a break.",
    f"{ACCOUNT_ID} string, first_date date, last_date date, used_days bigint",
    key=(ACCOUNT_ID, "first_date"),
    # New rows mostly extend recent spells, so older monthly partitions are rarely rewritten.
    partitioning=DatePartitioning("last_date", "month"),
    cluster_by=(ACCOUNT_ID,),
    audit_columns="batch_id bigint",
    stored_as="incremental",
)


def create_staged_counts_job() -> StreamJob:
    """Create a job that maintains the maximum count and number of reports per date and account.

    Report counts are additive, so each row stores the ID of the last batch merged into it. When
    a batch is reprocessed after a restart, rows that already include it are left unchanged.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            applied_reports = F.max(
                F.when(F.col("batch_id") >= batch_id, F.col("reports"))
            )
            return (
                union_and_repartition([existing, updates], [ACCOUNT_ID])
                .groupBy(*TRANSACTION_COUNTS.key)
                .agg(
                    F.max(TRANSACTION_COUNT).alias(TRANSACTION_COUNT),
                    F.coalesce(applied_reports, F.sum("reports")).alias("reports"),
                    F.greatest(F.max("batch_id"), F.max("arrived_in")).alias(
                        "batch_id"
                    ),
                )
                .sortWithinPartitions(ACCOUNT_ID, "date")
            )

        batch_counts = batch_df.groupBy(*TRANSACTION_COUNTS.key).agg(
            F.max(TRANSACTION_COUNT).alias(TRANSACTION_COUNT),
            F.count("*").alias("reports"),
        )
        warehouse[TRANSACTION_COUNTS].merge(
            batch_counts.withColumn("arrived_in", F.lit(batch_id)), merge_counts
        )

    return StreamJob(
        TRANSACTION_COUNTS.name,
        [TRANSACTIONS],
        prepare=itemgetter(TRANSACTIONS),
        absorb=process_batch,
        result=lambda warehouse: warehouse[TRANSACTION_COUNTS].read().drop("batch_id"),
    )


def create_active_users_job() -> StreamJob:
    """Create a job that maintains exact daily and 7-day active users using the account dimension.

    Activity in one month affects the counts for that month and the next. Recomputing a month's
    counts also requires the previous month's activity.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, _: int) -> None:
        with materialized(used_days(batch_df)) as batch_days:
            activity = attribute_activity_to_users(
                batch_days, _read_coverage_for_accounts(batch_days, warehouse)
            )
            updated_months = _merge_day_sets(activity, warehouse[ACTIVE_DAYS], USER_ID)
        output_months = expand_months(updated_months, after=1)
        input_months = expand_months(output_months, before=1)
        counts = active_user_counts(
            warehouse[ACTIVE_DAYS].read_partitions(input_months)
        )
        warehouse[ACTIVE_COUNTS].upsert(
            counts.filter(ACTIVE_COUNTS.lies_in(output_months))
        )

    return StreamJob(
        ACTIVE_COUNTS.name,
        [TRANSACTIONS],
        prepare=itemgetter(TRANSACTIONS),
        absorb=process_batch,
        result=lambda warehouse: warehouse[ACTIVE_COUNTS].read(),
    )


def extend_spells(spells: DataFrame, new_days: DataFrame, batch_id: int) -> DataFrame:
    """Merge new day sets into spells, the maximal runs of usage dates at most seven days apart.

    Each spell stores the ID of the batch that last extended it, so no batch is counted twice.
    """
    existing = spells.withColumnsRenamed(
        {"first_date": "first_day", "last_date": "last_day"}
    )
    existing = existing.withColumn(
        "counted", F.when(F.col("batch_id") == batch_id, F.col("used_days"))
    )
    spans = union_all(
        [existing, day_sets.to_spans(new_days, [ACCOUNT_ID], WINDOW_DAYS)]
    )
    sum_columns = ["used_days", "counted", "day_count", "batch_id"]
    return merge_spans(spans, [ACCOUNT_ID], WINDOW_DAYS, add_up=sum_columns).select(
        ACCOUNT_ID,
        F.col("first_day").alias("first_date"),
        F.col("last_day").alias("last_date"),
        F.expr(
            "coalesce(counted, zeroifnull(used_days) + zeroifnull(day_count)) AS used_days"
        ),
        F.nvl2("day_count", F.lit(batch_id), "batch_id").alias("batch_id"),
    )


def build_activity_spells_job() -> StreamJob:
    """Create a job that sessionizes account activity. A late row may extend a spell or merge two.

    Each batch reads the day sets for its months, and spells ending in or after the month before
    its earliest one. Day sets are written last so that a retried batch still sees its days as new.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        days_table = warehouse[USAGE_DAYS].create()
        spells_table = warehouse[SPELLS].create()
        with materialized(used_days(batch_df)) as batch_days:
            if not (months := days_table.partitions_of(batch_days)):
                return
            existing_days = days_table.read_partitions(months).withColumnRenamed(
                "days", "known"
            )
            new_days = batch_days.join(existing_days, [ACCOUNT_ID, "month"], "left")
            new_days = new_days.withColumn("days", F.expr("days & ~zeroifnull(known)"))
            accounts = batch_days.select(ACCOUNT_ID).distinct()
            spell_partitions = spells_table.partitions_between(
                min(expand_months(months, before=1))
            )
            existing_spells = spells_table.read_partitions(spell_partitions).join(
                accounts, ACCOUNT_ID, "left_semi"
            )
            spells_table.replace_keys(
                accounts,
                extend_spells(existing_spells, new_days, batch_id),
                spell_partitions,
            )
            _merge_day_sets(batch_days, days_table, ACCOUNT_ID)

    return StreamJob(
        SPELLS.name,
        [TRANSACTIONS],
        prepare=itemgetter(TRANSACTIONS),
        absorb=process_batch,
        result=lambda warehouse: warehouse[SPELLS].read().drop("batch_id"),
    )


def _read_coverage_for_accounts(accounts: DataFrame, warehouse: Warehouse) -> Coverage:
    """Read coverage from the accounts' hash buckets, rebuilding it once per dimension version."""
    dim = warehouse[DIM_ACCOUNT]
    lookup_tables = (warehouse[HOLDERS], warehouse[OPEN_INTERVALS])
    source_versions = {DIM_ACCOUNT.name: dim.version()}
    coverage = build_coverage_from_dimension(dim.read())
    for table, df in zip(lookup_tables, (coverage.holders, coverage.runs), strict=True):
        if table.marks() != source_versions:
            table.replace(df).set_marks(source_versions)
    buckets = warehouse[OPEN_INTERVALS].partitions_of(accounts)
    return Coverage(*(table.read_partitions(buckets) for table in lookup_tables))


def _merge_day_sets(day_sets_df: DataFrame, table: Table, key: str) -> set[date]:
    """Union day sets into the table by key and return the affected months."""
    return table.merge(
        day_sets_df,
        lambda existing, new: day_sets.union_by_key(union_all([existing, new]), [key]),
    )

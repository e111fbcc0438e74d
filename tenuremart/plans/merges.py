"""Incremental, key-based merges of new loads into existing tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, ACCOUNT_TYPE, USER_ID
from tenuremart.functions.labels import first_matching_label
from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.history import lifecycle_events
from tenuremart.models.relations import DIM_ACCOUNT, STG_TRANSACTIONS
from tenuremart.models.staging import stage_transactions
from tenuremart.operators.rows import union_all
from tenuremart.session import materialized
from tenuremart.sources.logs import AccountLogs
from tenuremart.sources.relation import Partition, DatePartitioning, Relation
from tenuremart.sources.tables import Warehouse

VERSION_KEY = (ACCOUNT_ID, "valid_from_at", USER_ID, ACCOUNT_TYPE)

MERGED_TRANSACTIONS = replace(
    STG_TRANSACTIONS,
    layer="merged",
    audit_columns="inserted_on date, updated_on date",
    stored_as="incremental",
)
MERGED_DIMENSION = replace(DIM_ACCOUNT, layer="merged", stored_as="incremental")
DIMENSION_CHANGES = Relation(
    "merged",
    "dim_account_changes",
    "The account versions that each merge inserted, updated or deleted.",
    f"{ACCOUNT_ID} string, valid_from_at timestamp, {USER_ID} string, {ACCOUNT_TYPE} string, "
    "change_type string, old_valid_to_at timestamp, new_valid_to_at timestamp, merged_on date",
    key=("merged_on", *VERSION_KEY),
    partitioning=DatePartitioning("merged_on"),
    cluster_by=(ACCOUNT_ID, "valid_from_at"),
)


def merge_transactions(
    raw_df: DataFrame, warehouse: Warehouse, merged_on: date
) -> set[Partition]:
    """Upsert raw transactions into the stored counts and return the affected date partitions.

    Counts only ever increase, so the merge is idempotent. `inserted_on` records the merge that
    inserted a key, and `updated_on` records the last merge that increased its count.
    """

    def merge_max_counts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        is_existing = F.isnotnull("inserted_on")
        has_increased = ~F.max(TRANSACTION_COUNT).eqNullSafe(
            F.max(F.when(is_existing, F.col(TRANSACTION_COUNT)))
        )
        updated_on = F.when(F.bool_or(is_existing) & has_increased, merged_on)
        return (
            union_all([existing_df, batch_df])
            .groupBy(*MERGED_TRANSACTIONS.key)
            .agg(
                F.max(TRANSACTION_COUNT).alias(TRANSACTION_COUNT),
                F.coalesce(F.max("inserted_on"), F.lit(merged_on)).alias("inserted_on"),
                updated_on.otherwise(F.max("updated_on")).alias("updated_on"),
            )
        )

    table = warehouse[MERGED_TRANSACTIONS]
    staged_df = stage_transactions(raw_df)
    if table.exists():
        return table.merge(staged_df, merge_max_counts)
    initial_df = staged_df.withColumns(
        {"inserted_on": F.lit(merged_on), "updated_on": F.lit(None)}
    )
    return table.replace(initial_df).partitions()


def get_merge_outcomes(warehouse: Warehouse, merged_on: date) -> DataFrame:
    """Return all stored counts with their `outcome` in the latest merge, dated `merged_on`."""
    outcome = first_matching_label(
        {
            "inserted": F.col("inserted_on") == merged_on,
            "updated": F.col("updated_on") == merged_on,
        },
        otherwise="unchanged",
    )
    counts_df = warehouse[MERGED_TRANSACTIONS].read()
    return counts_df.select(*STG_TRANSACTIONS.schema.names, outcome.alias("outcome"))


def merge_dimension(
    logs: AccountLogs, warehouse: Warehouse, loaded_after: date, merged_on: date
) -> DataFrame:
    """Merge lifecycle events loaded after `loaded_after` into the dimension; return the changes.

    A single event can change any period of its account, so affected accounts are rebuilt from
    their full event history. The change log is written before the dimension is updated, so an
    interrupted run loses no changes and a rerun produces no new ones.
    """
    table = warehouse[MERGED_DIMENSION].create()
    new_events_df = lifecycle_events(logs.loaded_after(loaded_after))
    with materialized(
        new_events_df.select(ACCOUNT_ID).dropna().distinct()
    ) as affected_ids_df:
        affected_logs = AccountLogs(
            lambda log: logs[log].join(affected_ids_df, ACCOUNT_ID, "left_semi")
        )
        with materialized(build_dimension_from_logs(affected_logs)) as rebuilt_df:
            changes_df = compute_dimension_changes(
                table.read_keys(affected_ids_df), rebuilt_df
            )
            warehouse[DIMENSION_CHANGES].upsert(
                changes_df.withColumn("merged_on", F.lit(merged_on))
            )
            table.replace_keys(affected_ids_df, rebuilt_df)
    return warehouse[DIMENSION_CHANGES].read_partitions([merged_on]).drop("merged_on")


def compute_dimension_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two dimensions and return the inserted, deleted and updated versions.

    A version counts as updated if its `valid_to_at` changed.
    """
    is_old = F.col("is_old")
    combined_df = union_all(
        [
            old_df.withColumn("is_old", F.lit(True)),
            new_df.withColumn("is_old", F.lit(False)),
        ]
    )
    old_valid_to = F.max(F.when(is_old, F.col("valid_to_at")))
    new_valid_to = F.max(F.when(~is_old, F.col("valid_to_at")))
    change_type = first_matching_label(
        {
            "inserted": ~F.bool_or(is_old),
            "deleted": F.bool_and(is_old),
            "updated": ~old_valid_to.eqNullSafe(new_valid_to),
        }
    )
    versions_df = combined_df.groupBy(*VERSION_KEY).agg(
        change_type.alias("change_type"),
        old_valid_to.alias("old_valid_to_at"),
        new_valid_to.alias("new_valid_to_at"),
    )
    return versions_df.filter(F.isnotnull("change_type"))

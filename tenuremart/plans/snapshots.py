"""An SCD Type 2 table of account states as known at each periodic snapshot.

Unlike the account dimension, it is never restated: a late-arriving event takes effect from the
next snapshot onward.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, ACCOUNT_STATUS, STATUSES
from tenuremart.functions.labels import label_rank
from tenuremart.models.history import lifecycle_events
from tenuremart.sources.logs import AccountLogs
from tenuremart.sources.relation import DatePartitioning, Relation
from tenuremart.sources.tables import Warehouse

ACCOUNT_SNAPSHOTS = Relation(
    "mrt",
    "account_snapshots",
    "One row per account and run of consecutive snapshots in which it was open, or closed.",
    f"{ACCOUNT_ID} string, valid_from_date date, valid_to_date date, account_state string, "
    "is_current boolean",
    key=(ACCOUNT_ID, "valid_from_date"),
    partitioning=DatePartitioning("valid_from_date"),
    cluster_by=(ACCOUNT_ID,),
    stored_as="incremental",
)


def get_account_states(logs: AccountLogs, day: date) -> DataFrame:
    """Return each account's state, 'open' or 'closed', from events dated and loaded up to `day`."""
    events_df = lifecycle_events(logs.loaded_by(day)).filter(
        F.isnotnull(ACCOUNT_ID) & (F.to_date("event_ts") <= day)
    )
    latest_status = F.max_by(
        ACCOUNT_STATUS, F.struct("event_ts", label_rank(ACCOUNT_STATUS, STATUSES))
    )
    state = F.when(latest_status == "closed", "closed").otherwise("open")
    return events_df.groupBy(ACCOUNT_ID).agg(state.alias("account_state"))


def merge_snapshot(states_df: DataFrame, warehouse: Warehouse, day: date) -> None:
    """Expire versions whose state changed by `day`; insert versions for new and changed accounts.

    Versions that start on `day` are not updated, so merging a snapshot is idempotent.
    """
    table = warehouse[ACCOUNT_SNAPSHOTS].create()
    if day < max(table.partitions(), default=day):
        raise ValueError(f"The table already holds a snapshot later than {day}.")
    current_df = (
        table.read()
        .filter("is_current")
        .withColumnRenamed("account_state", "old_state")
    )
    is_new = F.isnull("old_state")
    has_changed = (F.col("old_state") != F.col("account_state")) & (
        F.col("valid_from_date") < day
    )
    expired_version = F.struct(
        "valid_from_date",
        F.lit(day).alias("valid_to_date"),
        F.col("old_state").alias("account_state"),
    )
    new_version = F.struct(
        F.lit(day).alias("valid_from_date"),
        F.lit(None).alias("valid_to_date"),
        "account_state",
    )
    versions = F.when(is_new, F.array(new_version)).when(
        has_changed, F.array(expired_version, new_version)
    )
    updates_df = states_df.join(current_df, ACCOUNT_ID, "left").select(
        ACCOUNT_ID, F.inline(versions)
    )
    table.upsert(updates_df.withColumn("is_current", F.isnull("valid_to_date")))

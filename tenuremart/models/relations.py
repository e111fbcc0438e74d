"""Relation definitions for the staging (stg), intermediate (int) and mart (mrt) layers."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    ACTIVE_RATE,
    TRANSACTION_COUNT,
    DAILY_ACTIVE,
    DATE_DAY,
    OPEN_USERS,
    SEVEN_DAY_ACTIVE,
    ACCOUNT_STATUS,
    ACCOUNT_TYPE,
    USER_ID,
)
from tenuremart.models.calendar import ATTRIBUTES
from tenuremart.sources.relation import DatePartitioning, Relation

COLUMN_DESCRIPTIONS = {
    ACCOUNT_ID: "Opaque id of the account.",
    USER_ID: "Opaque id of the holder. Past staging, not_informed stands for all missing holders.",
    ACCOUNT_TYPE: "The account's product. Past staging, not_informed if the source gave none.",
    ACCOUNT_STATUS: "What happened to the account: created, closed or reopened.",
    TRANSACTION_COUNT: "The largest transaction count reported for the account and date.",
    DATE_DAY: "The calendar day, in UTC.",
    DAILY_ACTIVE: "Distinct users who transacted on an open account on the day.",
    SEVEN_DAY_ACTIVE: "Distinct users active on the day or on one of the six days before.",
    OPEN_USERS: "Distinct users with at least one account open on the day.",
    ACTIVE_RATE: "Seven-day active users over open users; null if nobody is open. May exceed 1.",
    "account_sk": "Surrogate key of the period: MD5 of the account id and the start.",
    "closed_ts": "When the account was closed.",
    "created_ts": "When the account was created.",
    "date": "The day of the transactions, in UTC.",
    "event_ts": "When the event happened.",
    "is_current": "Whether no close has been logged after the period's start.",
    "reopened_ts": "When the account was reopened.",
    "valid_from_at": "The creation or reopening that starts the period; included.",
    "valid_from_date": "The first day of the period, for joins to the calendar.",
    "valid_to_at": "The first close after the start; excluded, and null while current.",
    "valid_to_date": "The last day of the period, still counted as open; null while current.",
    "written_on": "The as-of day of the run that last wrote the row.",
}

_documented_relation = partial(Relation, column_descriptions=COLUMN_DESCRIPTIONS)

STG_CREATED = _documented_relation(
    "stg",
    "stg_accounts_created",
    "Account creations, one row per account and creation time.",
    f"{ACCOUNT_ID} string, {USER_ID} string, {ACCOUNT_TYPE} string, created_ts timestamp",
    key=(ACCOUNT_ID, "created_ts"),
    partitioning=DatePartitioning("created_ts", "month"),
)
STG_CLOSED = _documented_relation(
    "stg",
    "stg_accounts_closed",
    "Account closures, one row per account and closure time.",
    f"{ACCOUNT_ID} string, closed_ts timestamp",
    key=(ACCOUNT_ID, "closed_ts"),
    partitioning=DatePartitioning("closed_ts", "month"),
)
STG_REOPENED = _documented_relation(
    "stg",
    "stg_accounts_reopened",
    "Account reopenings, one row per account and reopening time.",
    f"{ACCOUNT_ID} string, reopened_ts timestamp",
    key=(ACCOUNT_ID, "reopened_ts"),
    partitioning=DatePartitioning("reopened_ts", "month"),
)
STG_TRANSACTIONS = _documented_relation(
    "stg",
    "stg_accounts_transactions",
    "Transaction counts, one row per date and account.",
    f"date date, {ACCOUNT_ID} string, {TRANSACTION_COUNT} bigint",
    key=("date", ACCOUNT_ID),
    partitioning=DatePartitioning("date"),
    cluster_by=(ACCOUNT_ID,),
)
INT_HISTORY = _documented_relation(
    "int",
    "int_account_status_history",
    "All lifecycle events on one timeline. User and type are not_applied except on creations.",
    f"{ACCOUNT_ID} string, event_ts timestamp, {ACCOUNT_STATUS} string, {USER_ID} string, {ACCOUNT_TYPE} string",
    key=(ACCOUNT_ID, "event_ts", ACCOUNT_STATUS),
    partitioning=DatePartitioning("event_ts", "month"),
)
INT_EXPECTED_PERIODS = _documented_relation(
    "int",
    "expected_dim_account_periods",
    "One row per creation or reopening: the control total for the account dimension.",
    f"{ACCOUNT_ID} string, valid_from_at timestamp",
    stored_as="view",
)
INT_ACTIVITY = _documented_relation(
    "int",
    "int_user_activity_daily",
    "One row per date and user who transacted on an account that was open on that date.",
    f"date date, {USER_ID} string",
    key=("date", USER_ID),
    partitioning=DatePartitioning("date"),
    cluster_by=(USER_ID,),
)
INT_OPEN_USERS = _documented_relation(
    "int",
    "int_open_users_daily",
    "One row per day and user with at least one open account.",
    f"{DATE_DAY} date, {USER_ID} string",
    key=(DATE_DAY, USER_ID),
    partitioning=DatePartitioning(DATE_DAY),
    cluster_by=(USER_ID,),
    audit_columns="written_on date",
    stored_as="incremental",
)
DIM_ACCOUNT = _documented_relation(
    "mrt",
    "dim_account",
    "Type 2 account dimension: one row per period from a creation or reopening to the next close.",
    f"account_sk string, {ACCOUNT_ID} string, {USER_ID} string, {ACCOUNT_TYPE} string, is_current boolean, "
    "valid_from_date date, valid_to_date date, valid_from_at timestamp, valid_to_at timestamp",
    partitioning=DatePartitioning("valid_from_date", "month"),
    cluster_by=(ACCOUNT_ID, "valid_from_at"),
)
DIM_DATE = Relation(
    "mrt",
    "dim_date",
    "The calendar: one row per day, with week, month, quarter, year and prior-year attributes.",
    ", ".join(f"{name} {data_type}" for name, (data_type, _, _) in ATTRIBUTES.items()),
    key=(DATE_DAY,),
    column_descriptions={
        name: description for name, (_, _, description) in ATTRIBUTES.items()
    },
)
FCT_METRICS = _documented_relation(
    "mrt",
    "fct_user_metrics_daily",
    "Daily user engagement: one row per day with active users, open users and the active rate.",
    f"{DATE_DAY} date, {DAILY_ACTIVE} bigint, {SEVEN_DAY_ACTIVE} bigint, {OPEN_USERS} bigint, "
    f"{ACTIVE_RATE} double",
    key=(DATE_DAY,),
    partitioning=DatePartitioning(DATE_DAY),
    audit_columns="written_on date",
    stored_as="incremental",
)

RELATIONS = {
    relation.name: relation
    for relation in (
        STG_CREATED,
        STG_CLOSED,
        STG_REOPENED,
        STG_TRANSACTIONS,
        INT_HISTORY,
        INT_EXPECTED_PERIODS,
        INT_ACTIVITY,
        INT_OPEN_USERS,
        DIM_ACCOUNT,
        DIM_DATE,
        FCT_METRICS,
    )
}


def written_on(df: DataFrame, as_of: date) -> DataFrame:
    """Add the `written_on` audit column of an incremental table, set to the run's as-of date."""
    return df.withColumn("written_on", F.lit(as_of))

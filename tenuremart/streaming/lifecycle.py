"""Streaming jobs for account lifecycle events: created, closed and reopened."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    DATE_DAY,
    NOT_INFORMED,
    OPEN_USERS,
    ACCOUNT_STATUS,
    USER_ID,
)
from tenuremart.functions.dates import expand_months
from tenuremart.models.accounts import build_active_periods
from tenuremart.models.coverage import Coverage, build_open_intervals
from tenuremart.models.history import lifecycle_events
from tenuremart.models.open_users import build_open_spans
from tenuremart.operators.as_of import find_next_match
from tenuremart.operators.rows import join_skewed
from tenuremart.operators.spans import count_covering_spans, merge_spans
from tenuremart.session import materialized
from tenuremart.sources.logs import CLOSED, CREATED, REOPENED
from tenuremart.sources.relation import (
    HashPartitioning,
    Partition,
    DatePartitioning,
    Relation,
)
from tenuremart.sources.tables import Table, Warehouse
from tenuremart.streaming.runner import StreamJob

QUICK_REOPEN_WINDOW = timedelta(hours=168)

EVENTS = Relation(
    "stream",
    "lifecycle_events",
    "Every lifecycle event that has arrived, once.",
    f"{ACCOUNT_ID} string, event_ts timestamp, {ACCOUNT_STATUS} string",
    key=(ACCOUNT_ID, "event_ts", ACCOUNT_STATUS),
    partitioning=DatePartitioning("event_ts", "month"),
    cluster_by=(ACCOUNT_ID, "event_ts"),
    stored_as="incremental",
)

# Tables are single-writer, so each job that needs event history keeps its own copy. Jobs that
# look up an account's full history hash-partition their copy by account ID.
PERIOD_EVENTS = replace(
    EVENTS, name="account_period_events", partitioning=HashPartitioning(ACCOUNT_ID)
)
REOPEN_EVENTS = replace(EVENTS, name="quick_reopen_events")
HOLDER_EVENTS = replace(
    PERIOD_EVENTS,
    name="open_user_events",
    description="Every lifecycle event that has arrived; a creation once for each user it named.",
    columns=f"{EVENTS.columns}, {USER_ID} string",
    key=(*EVENTS.key, USER_ID),
)
USER_ACCOUNTS = Relation(
    "stream",
    "named_holders",
    "For each user, the accounts of which some creation has named them the holder.",
    f"{USER_ID} string, {ACCOUNT_ID} string",
    key=(USER_ID, ACCOUNT_ID),
    partitioning=HashPartitioning(USER_ID),
    cluster_by=(USER_ID,),
    stored_as="incremental",
)

PERIODS = Relation(
    "stream",
    "account_periods",
    "The periods of the created accounts, by the events that have arrived.",
    f"{ACCOUNT_ID} string, valid_from_at timestamp, valid_to_at timestamp, is_current boolean",
    key=(ACCOUNT_ID, "valid_from_at"),
    partitioning=HashPartitioning(ACCOUNT_ID),
    cluster_by=(ACCOUNT_ID, "valid_from_at"),
    stored_as="incremental",
)
CLOSES = Relation(
    "stream",
    "quick_reopens",
    "Each close, with the first reopening within seven days if there was one.",
    f"{ACCOUNT_ID} string, closed_ts timestamp, reopened_ts timestamp, undone boolean",
    key=(ACCOUNT_ID, "closed_ts"),
    partitioning=DatePartitioning("closed_ts", "month"),
    cluster_by=(ACCOUNT_ID, "closed_ts"),
    stored_as="incremental",
)
USER_SPANS = Relation(
    "stream",
    "user_open_spans",
    "Each user's unbroken runs of open days. A run that is still going ends on 9999-12-31.",
    f"{USER_ID} string, first_day date, last_day date",
    key=(USER_ID, "first_day"),
    partitioning=HashPartitioning(USER_ID),
    cluster_by=(USER_ID,),
    stored_as="incremental",
)
BUCKET_COUNTS = Relation(
    "stream",
    "open_user_counts_by_bucket",
    "What each bucket of the users' runs adds to the open users of each day.",
    f"bucket int, {DATE_DAY} date, {OPEN_USERS} bigint",
    key=("bucket", DATE_DAY),
    stored_as="incremental",
)
OPEN_COUNTS = Relation(
    "stream",
    "open_user_counts",
    "The number of users with an open account on each day that had any.",
    f"{DATE_DAY} date, {OPEN_USERS} bigint",
    key=(DATE_DAY,),
)


def create_timeline_job() -> StreamJob:
    """Create a job that appends events to a deduplicated timeline, however late they arrive."""
    return StreamJob(
        EVENTS.name,
        [CREATED, CLOSED, REOPENED],
        prepare=lifecycle_events,
        absorb=lambda warehouse, batch_df, _: _store_new_events(
            batch_df, warehouse[EVENTS]
        ),
        result=lambda warehouse: warehouse[EVENTS].read(),
    )


def create_account_periods_job() -> StreamJob:
    """Create a job that maintains account periods and corrects them for out-of-order events.

    Start events are append-only, so a period's end can change but a period is never deleted.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, _: int) -> None:
        _store_new_events(batch_df, warehouse[PERIOD_EVENTS])
        with (
            materialized(_distinct_accounts(batch_df)) as accounts,
            materialized(warehouse[PERIOD_EVENTS].read_keys(accounts)) as events,
        ):
            created_accounts = _distinct_accounts(
                events.filter(F.col(ACCOUNT_STATUS) == "created")
            )
            periods = (
                join_skewed(
                    build_active_periods(events),
                    created_accounts,
                    [ACCOUNT_ID],
                    "left_semi",
                )
                .filter(F.isnotnull("valid_from_at"))
                .withColumn("is_current", F.isnull("valid_to_at"))
            )
            warehouse[PERIODS].upsert(periods)

    return StreamJob(
        PERIODS.name,
        [CREATED, CLOSED, REOPENED],
        prepare=lifecycle_events,
        absorb=process_batch,
        result=lambda warehouse: warehouse[PERIODS].read(),
    )


def quick_reopens(
    events: DataFrame, max_gap: timedelta = QUICK_REOPEN_WINDOW
) -> DataFrame:
    """Return each distinct close with the account's next reopen within `max_gap`, inclusive."""
    valid_events = events.filter(F.col(ACCOUNT_STATUS) != "created").dropna(
        subset=[ACCOUNT_ID, "event_ts"]
    )
    closes = find_next_match(
        valid_events,
        ACCOUNT_ID,
        "event_ts",
        F.col(ACCOUNT_STATUS) == "reopened",
        inclusive=True,
    )
    reopened_ts = F.when(
        F.col("matched_at") <= F.col("event_ts") + max_gap, F.col("matched_at")
    )
    return closes.select(
        ACCOUNT_ID,
        F.col("event_ts").alias("closed_ts"),
        reopened_ts.alias("reopened_ts"),
        reopened_ts.isNotNull().alias("undone"),
    )


def create_quick_reopens_job() -> StreamJob:
    """Create a job that matches close events to reopen events, regardless of arrival order.

    An event can only affect its account's close events in the same or the previous month.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, _: int) -> None:
        affected_months = expand_months(
            _store_new_events(batch_df, warehouse[REOPEN_EVENTS]) - {None}, before=1
        )
        events = warehouse[REOPEN_EVENTS].read_partitions(
            expand_months(affected_months, after=1)
        )
        with materialized(_distinct_accounts(batch_df)) as accounts:
            closes = quick_reopens(events.join(accounts, ACCOUNT_ID, "left_semi"))
            warehouse[CLOSES].upsert(closes.filter(CLOSES.lies_in(affected_months)))

    return StreamJob(
        CLOSES.name,
        [CLOSED, REOPENED],
        prepare=partial(lifecycle_events, statuses=["closed", "reopened"]),
        absorb=process_batch,
        result=lambda warehouse: warehouse[CLOSES].read(),
    )


def open_user_counts_job(as_of: date) -> StreamJob:
    """Create a job that maintains daily counts of users with an open account, up to `as_of`.

    A batch can affect any user ever listed as a holder of one of its accounts. Those users' open
    spans are rebuilt from all their accounts, and the counts for their hash buckets are recomputed,
    so late-arriving events, including closes, correct the counts for any past date.
    """

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, _: int) -> None:
        events_table = warehouse[HOLDER_EVENTS]
        user_accounts_table = warehouse[USER_ACCOUNTS]
        _store_new_events(batch_df, events_table)
        _store_new_events(_extract_user_accounts(batch_df), user_accounts_table)
        affected_holders = _extract_user_accounts(
            events_table.read_keys(_distinct_accounts(batch_df))
        )
        with (
            materialized(affected_holders.select(USER_ID).distinct()) as users,
            materialized(
                _distinct_accounts(user_accounts_table.read_keys(users))
            ) as accounts,
        ):
            spans = _build_holder_spans(events_table.read_keys(accounts))
            merged_spans = merge_spans(
                spans.join(users, USER_ID, "left_semi"), [USER_ID]
            )
            warehouse[USER_SPANS].replace_keys(users, merged_spans)
            _recompute_open_counts(users, warehouse, as_of)

    return StreamJob(
        OPEN_COUNTS.name,
        [CREATED, CLOSED, REOPENED],
        prepare=lifecycle_events,
        absorb=process_batch,
        result=lambda warehouse: warehouse[OPEN_COUNTS].read(),
    )


def _store_new_events(batch_df: DataFrame, table: Table) -> set[Partition]:
    """Deduplicate the batch, append its new rows and return the partitions of the whole batch."""
    return table.append_new(batch_df.select(*table.relation.key).distinct())


def _distinct_accounts(df: DataFrame) -> DataFrame:
    return df.select(ACCOUNT_ID).dropna().distinct()


def _build_holder_spans(events: DataFrame) -> DataFrame:
    """Build open spans per account holder, using the minimum user ID of each creation event."""
    creations = events.filter(F.col(ACCOUNT_STATUS) == "created").groupBy(
        ACCOUNT_ID, "event_ts"
    )
    holders = creations.agg(
        F.coalesce(F.min(USER_ID), F.lit(NOT_INFORMED)).alias(USER_ID)
    )
    coverage = Coverage(
        holders.select(ACCOUNT_ID, USER_ID).distinct(), build_open_intervals(events)
    )
    return build_open_spans(coverage.rows(), as_of=date.max)


def _extract_user_accounts(events: DataFrame) -> DataFrame:
    creations = events.filter(
        (F.col(ACCOUNT_STATUS) == "created") & F.isnotnull(ACCOUNT_ID)
    )
    return creations.fillna(NOT_INFORMED, subset=[USER_ID]).select(USER_ID, ACCOUNT_ID)


def _recompute_open_counts(users: DataFrame, warehouse: Warehouse, as_of: date) -> None:
    """Recompute daily counts for these users' hash buckets, then sum across all buckets."""
    spans_table = warehouse[USER_SPANS]
    bucket = USER_SPANS.partitioning.of_rows().alias("bucket")
    bucket_spans = spans_table.read_partitions(spans_table.partitions_of(users)).select(
        "*", bucket
    )
    counts = count_covering_spans(bucket_spans, until=as_of, by=["bucket"]).toDF(
        "bucket", DATE_DAY, OPEN_USERS
    )
    warehouse[BUCKET_COUNTS].replace_keys(users.select(bucket).distinct(), counts)
    totals = (
        warehouse[BUCKET_COUNTS]
        .read()
        .groupBy(DATE_DAY)
        .agg(F.sum(OPEN_USERS).alias(OPEN_USERS))
    )
    warehouse[OPEN_COUNTS].replace(totals)

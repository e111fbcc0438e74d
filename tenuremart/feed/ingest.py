"""Store validated feed deliveries and load them into the logs and the fact table.

Every table is keyed by `line_id`, so re-ingesting the same lines is idempotent.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, ACCOUNT_TYPE, USER_ID
from tenuremart.feed.validation import validate
from tenuremart.operators.rows import union_all
from tenuremart.plans.build import BuildOptions, BuildResult, build
from tenuremart.plans.loads import expect_loads_from
from tenuremart.session import cached, run_concurrently
from tenuremart.sources.logs import ALL_LOGS, FEED, LIFECYCLE_LOGS, Log, AccountLogs
from tenuremart.sources.relation import DatePartitioning, Relation
from tenuremart.sources.tables import Warehouse

REJECTED_LINES = Relation(
    "quarantine",
    "feed_lines",
    "Delivered lines that were not accepted, with their payload and the reason.",
    f"{FEED.columns}, reason string",
    key=("line_id",),
    partitioning=DatePartitioning("load_date"),
    cluster_by=("line_id",),
    stored_as="incremental",
)
ACCEPTED_LINES = {
    log: replace(
        REJECTED_LINES,
        layer="feed",
        name=log.name,
        description=f"The accepted lines for {log.name}, typed.",
        columns=f"line_id bigint, {log.columns}",
    )
    for log in ALL_LOGS
}
RAW_LOG_TABLES = {
    log: Relation(
        "raw",
        log.name,
        f"The warehouse's own copy of {log.name}. Rows from a delivery carry their line_id.",
        log.columns,
        key=("line_id",),
        partitioning=DatePartitioning("load_date", "month"),
        cluster_by=("load_date", ACCOUNT_ID),
        audit_columns="line_id bigint",
        stored_as="incremental",
    )
    for log in ALL_LOGS
}


def ingest(feed_df: DataFrame, warehouse: Warehouse) -> None:
    """Write valid lines to one typed table per log, and quarantine invalid lines."""
    with cached(validate(feed_df)) as validated_df:
        rejected_df = validated_df.filter("status != 'ok'").withColumnRenamed(
            "status", "reason"
        )
        store_lines(
            warehouse,
            validated_df.filter("status = 'ok'"),
            {REJECTED_LINES: rejected_df},
        )


def store_lines(
    warehouse: Warehouse,
    accepted: DataFrame,
    side_outputs: Mapping[Relation, DataFrame],
) -> None:
    """Append accepted lines and side outputs to their target tables, skipping existing keys."""
    timestamp_cols = {log.time: F.col("event_ts") for log in LIFECYCLE_LOGS.values()}
    typed_outputs = {
        relation: accepted.filter(F.col("source_table") == log.name).withColumns(
            timestamp_cols
        )
        for log, relation in ACCEPTED_LINES.items()
    }
    writes = [
        partial(warehouse[target].append_new, df)
        for target, df in (typed_outputs | side_outputs).items()
    ]
    run_concurrently(warehouse.spark, writes)


def read_accepted_lines(warehouse: Warehouse) -> DataFrame:
    """Union the four typed tables, tagging each row with its `source_table`."""
    return union_all(
        warehouse[relation].read().withColumn("source_table", F.lit(log.name))
        for log, relation in ACCEPTED_LINES.items()
    )


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Return one row per ingested line, with its status and, if accepted, its parsed values."""
    accepted_df = read_accepted_lines(warehouse).withColumn("status", F.lit("ok"))
    rejected_df = warehouse[REJECTED_LINES].read().withColumnRenamed("reason", "status")
    event_ts = F.coalesce(*[log.time for log in LIFECYCLE_LOGS.values()]).alias(
        "event_ts"
    )
    return union_all([accepted_df, rejected_df]).select(
        "line_id",
        "source_table",
        "status",
        ACCOUNT_ID,
        USER_ID,
        ACCOUNT_TYPE,
        event_ts,
        "date",
        TRANSACTION_COUNT,
    )


def ingest_and_union_logs(
    feed_df: DataFrame, logs: AccountLogs, warehouse: Warehouse
) -> AccountLogs:
    """Ingest the feed and return the logs unioned with all accepted lines, without copying them."""
    ingest(feed_df, warehouse)
    if min_load_date := feed_df.agg(F.min("load_date")).first()[0]:
        expect_loads_from(min_load_date, warehouse)
    accepted_logs = AccountLogs(
        lambda log: warehouse[ACCEPTED_LINES[log]].read().drop("line_id")
    )
    return AccountLogs(lambda log: union_all([logs[log], accepted_logs[log]]))


def copy_logs(logs: AccountLogs, warehouse: Warehouse) -> AccountLogs:
    """Return the warehouse copies of the logs, creating them on first use. Sources are unchanged.

    Each task writes its input rows, in their original order, to one file per load month.
    """

    def copy_if_missing(log: Log) -> None:
        table = warehouse[RAW_LOG_TABLES[log]]
        if not table.exists():
            table.replace(logs[log].withColumn("line_id", F.lit(None)), arranged=True)

    run_concurrently(
        warehouse.spark, [partial(copy_if_missing, log) for log in ALL_LOGS]
    )
    return AccountLogs(
        lambda log: warehouse[RAW_LOG_TABLES[log]].read().drop("line_id")
    )


def load_deliveries(
    feed_df: DataFrame,
    logs: AccountLogs,
    warehouse: Warehouse,
    as_of: date,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Validate feed lines, append them to the raw log tables and refresh the warehouse."""
    ingest(feed_df, warehouse)
    warehouse_logs = copy_logs(logs, warehouse)
    load_dates = [row[0] for row in feed_df.select("load_date").distinct().collect()]

    def append_accepted(log: Log) -> None:
        accepted_df = warehouse[ACCEPTED_LINES[log]].read_partitions(load_dates)
        warehouse[RAW_LOG_TABLES[log]].append_new(
            accepted_df, among="line_id IS NOT NULL"
        )

    if load_dates:
        expect_loads_from(min(load_dates), warehouse)
    run_concurrently(
        warehouse.spark, [partial(append_accepted, log) for log in ALL_LOGS]
    )
    return build(warehouse_logs, warehouse, as_of, options)

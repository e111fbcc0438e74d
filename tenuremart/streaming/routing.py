"""Validate the streaming feed and route aside lines that the nightly refresh cannot use."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID
from tenuremart.feed.ingest import REJECTED_LINES, read_accepted_lines, store_lines
from tenuremart.feed.validation import VALUE_TYPES, validate
from tenuremart.functions.labels import first_matching_label
from tenuremart.operators.rows import union_all
from tenuremart.plans.refresh import METRICS_REPAIR_DAYS
from tenuremart.session import cached
from tenuremart.sources.logs import FEED
from tenuremart.sources.tables import Warehouse
from tenuremart.streaming.runner import StreamJob

LATE_LINES = replace(
    REJECTED_LINES,
    layer="feed",
    name="too_late",
    description="Valid lines whose day is older than the repair window. They need a backfill.",
    columns=", ".join(
        [FEED.columns, *(f"{name} {dtype}" for name, dtype in VALUE_TYPES.items())]
    ),
)


def route(lines: DataFrame, repair_days: int = METRICS_REPAIR_DAYS) -> DataFrame:
    """Validate lines and add their `route`: a failed status, 'null_key', 'too_late' or 'accepted'.

    Lateness is measured against each line's load date, so it is independent of arrival order.
    """
    event_date = F.coalesce(F.to_date("event_ts"), "date")
    route_conditions = {
        "null_key": F.isnull(ACCOUNT_ID) | event_date.isNull(),
        "too_late": F.datediff("load_date", event_date) > repair_days,
    }
    valid_route = first_matching_label(route_conditions, otherwise="accepted")
    return validate(lines).withColumn(
        "route", F.when(F.col("status") == "ok", valid_route).otherwise(F.col("status"))
    )


def route_counts(warehouse: Warehouse) -> DataFrame:
    """Count stored lines by load date, source table and route."""
    routed_dfs = [
        read_accepted_lines(warehouse).withColumn("route", F.lit("accepted")),
        warehouse[LATE_LINES].read().withColumn("route", F.lit("too_late")),
        warehouse[REJECTED_LINES].read().withColumnRenamed("reason", "route"),
    ]
    grouped = union_all(routed_dfs).groupBy("load_date", "source_table", "route")
    return grouped.agg(F.count("*").alias("line_count"))


def create_feed_routing_job(repair_days: int = METRICS_REPAIR_DAYS) -> StreamJob:
    """Create a job that routes lines to their typed log table, the backfill queue or quarantine."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as lines:
            rejected = lines.filter("route NOT IN ('accepted', 'too_late')")
            side_outputs = {
                LATE_LINES: lines.filter("route = 'too_late'"),
                REJECTED_LINES: rejected.withColumnRenamed("route", "reason"),
            }
            store_lines(warehouse, lines.filter("route = 'accepted'"), side_outputs)

    return StreamJob(
        "feed_routing",
        [FEED],
        prepare=lambda streams: route(streams[FEED], repair_days),
        absorb=process_batch,
        result=route_counts,
    )

"""Checks and monitors on the raw logs, before staging masks their data quality issues."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, ACCOUNT_TYPE, USER_ID
from tenuremart.functions.labels import all_matching_labels, first_matching_label
from tenuremart.operators.rows import union_all
from tenuremart.operators.spans import fill_missing_days
from tenuremart.quality.generic import find_duplicate_variants
from tenuremart.sources.logs import ALL_LOGS, LIFECYCLE_LOGS, Log, AccountLogs

# Maximum lag in days for each bucket. The boundaries match the metric and repair windows.
LAG_BUCKETS = {"ahead": -1, "same_day": 0, "1_to_6": 6, "7_to_14": 14, "15_to_30": 30}
BASELINE_DAYS = 7


def get_required_columns(log: Log) -> list[str]:
    """Return the columns of a lifecycle log that must not be null."""
    return [name for name in log.fields if name != ACCOUNT_TYPE]


def find_missing_values(logs: AccountLogs) -> DataFrame:
    """Return one row per null value in a required column of the raw lifecycle logs."""

    def find_nulls(log: Log) -> DataFrame:
        required_columns = get_required_columns(log)
        null_columns = all_matching_labels(
            {name: F.isnull(name) for name in required_columns}
        )
        incomplete_rows = logs[log].filter(
            " OR ".join(f"{name} IS NULL" for name in required_columns)
        )
        exploded = incomplete_rows.withColumn("column_name", F.explode(null_columns))
        return exploded.withColumnRenamed(log.time, "event_ts")

    return _union_per_log(find_nulls, LIFECYCLE_LOGS.values()).select(
        "source_table", "column_name", ACCOUNT_ID, USER_ID, "event_ts", "load_date"
    )


def find_duplicate_keys(logs: AccountLogs) -> DataFrame:
    """Return each log's duplicate (account, time) keys with their row and variant counts."""

    def find_duplicates(log: Log) -> DataFrame:
        duplicates = find_duplicate_variants(
            logs[log].select(*log.fields), [ACCOUNT_ID, log.time]
        )
        return duplicates.select(
            ACCOUNT_ID, _event_timestamp(log).alias("key_ts"), "row_count", "variants"
        )

    return _union_per_log(find_duplicates)


def compute_source_freshness(logs: AccountLogs, checked_at: datetime) -> DataFrame:
    """Compute each log's freshness at `checked_at`. A naive datetime is treated as UTC.

    A single future-dated row makes a stale log look fresh, so the latest timestamp that is not in
    the future is reported as well.
    """
    now = F.lit(checked_at if checked_at.tzinfo else checked_at.replace(tzinfo=UTC))

    def compute_freshness(log: Log) -> DataFrame:
        event_ts = _event_timestamp(log)
        return logs[log].agg(
            F.max(event_ts).alias("max_loaded_at"),
            _seconds_between(F.max(event_ts), now).alias("age_seconds"),
            F.max(F.when(event_ts <= now, event_ts)).alias("latest_past_at"),
            F.count_if(event_ts > now).alias("future_rows"),
        )

    return _union_per_log(compute_freshness)


def check_freshness(
    logs: AccountLogs, checked_at: datetime, max_age: timedelta
) -> DataFrame:
    """Return the logs that have no event within `max_age` before `checked_at`."""
    cutoff = (
        checked_at if checked_at.tzinfo else checked_at.replace(tzinfo=UTC)
    ) - max_age
    is_stale = F.isnull("latest_past_at") | (F.col("latest_past_at") < cutoff)
    return compute_source_freshness(logs, checked_at).filter(is_stale)


def profile_late_arrivals(logs: AccountLogs) -> DataFrame:
    """Count each log's events per lag bucket, measured in days from event date to first load."""

    def compute_lags(log: Log) -> DataFrame:
        events = (
            logs[log]
            .groupBy(ACCOUNT_ID, log.time)
            .agg(F.min("load_date").alias("arrived"))
        )
        return events.select(F.datediff("arrived", F.to_date(log.time)).alias("lag"))

    bucket_conditions = {
        name: F.col("lag") <= max_lag for name, max_lag in LAG_BUCKETS.items()
    }
    bucket = first_matching_label(
        {"unknown": F.isnull("lag"), **bucket_conditions}, otherwise="over_30"
    )
    counts = (
        _union_per_log(compute_lags)
        .groupBy("source_table", bucket.alias("lag_band"))
        .agg(F.count("*").alias("event_count"), F.max("lag").alias("max_lag_days"))
    )
    share = F.col("event_count") / F.sum("event_count").over(
        Window.partitionBy("source_table")
    )
    return counts.select(
        "source_table", "lag_band", "event_count", share.alias("share"), "max_lag_days"
    )


def classify_load_volumes(
    logs: AccountLogs, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Classify each daily load's row count against the median of the previous seven days."""
    loads = _union_per_log(lambda log: logs[log].select("load_date"))
    counts = loads.groupBy("source_table", "load_date").agg(
        F.count("*").alias("row_count")
    )
    baseline_window = (
        Window.partitionBy("source_table")
        .orderBy("load_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    recent_counts = F.sort_array(F.collect_list("row_count").over(baseline_window))
    median = F.when(
        F.size(recent_counts) == BASELINE_DAYS, F.get(recent_counts, BASELINE_DAYS // 2)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    verdict_conditions = {
        "no_baseline": F.zeroifnull(baseline) == 0,
        "missing": row_count == 0,
        "low": row_count < min_ratio * baseline,
        "high": row_count > max_ratio * baseline,
    }
    return (
        fill_missing_days(counts, ["source_table"], "load_date")
        .withColumn("baseline", median)
        .withColumn("verdict", first_matching_label(verdict_conditions, otherwise="ok"))
    )


def _union_per_log(
    build_df: Callable[[Log], DataFrame], logs: Iterable[Log] = ALL_LOGS
) -> DataFrame:
    return union_all(
        build_df(log).select(F.lit(log.name).alias("source_table"), "*") for log in logs
    )


def _event_timestamp(log: Log) -> Column:
    return F.col(log.time).cast("timestamp")


def _seconds_between(start: Column, end: Column) -> Column:
    """Return the difference in whole seconds, floored without using floating-point arithmetic."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))

"""Compute point-in-time features for multiple cutoff dates in a single pass.

Features use only rows whose event date and load date both precede the cutoff. Late-arriving rows
are therefore excluded in training just as they are in scoring, which avoids training-serving skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    TRANSACTION_COUNT,
    PRODUCT_TYPES,
    ACCOUNT_STATUS,
    ACCOUNT_TYPE,
)
from tenuremart.functions import day_masks
from tenuremart.functions.dates import trunc_to_month
from tenuremart.models.history import lifecycle_events
from tenuremart.operators import day_sets
from tenuremart.sources.logs import AccountLogs

USAGE_WINDOWS = (3, 7, 14, 28, 56, 112)


def explode_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Replicate each row once per cutoff date, adding a `cutoff` column."""
    return df.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))


def build_point_in_time_usage(
    transactions_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build active-day bitmasks per account and `known_at`, the first cutoff with the data available."""
    available_date = F.greatest("date", "load_date")
    known_at = F.coalesce(
        *[F.when(available_date < cutoff, cutoff) for cutoff in sorted(cutoffs)]
    )
    daily_masks_df = transactions_df.filter(F.col(TRANSACTION_COUNT) > 0).select(
        ACCOUNT_ID,
        known_at.alias("known_at"),
        trunc_to_month("date").alias("month"),
        day_masks.day_mask("date").alias("days"),
    )
    return day_sets.union_by_key(daily_masks_df.dropna(), [ACCOUNT_ID, "known_at"])


def build_usage_features(
    usage_df: DataFrame, key_col: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute frequency, recency and trend features for each cutoff and key with prior activity."""
    available_df = explode_cutoffs(usage_df, cutoffs).filter("known_at <= cutoff")
    active_mask = F.col("days")

    def count_active_days(window_days: int) -> Column:
        window_mask = day_masks.span_mask(
            "month", F.date_sub("cutoff", window_days), "cutoff"
        )
        return F.sum(F.bit_count(active_mask.bitwiseAND(window_mask))).alias(
            f"used_{window_days}"
        )

    totals_df = (
        day_sets.union_by_key(available_df, ["cutoff", key_col])
        .groupBy("cutoff", key_col)
        .agg(
            *map(count_active_days, USAGE_WINDOWS),
            F.sum(F.bit_count(active_mask)).alias("used"),
            F.datediff(
                "cutoff", F.max(day_masks.latest_day("month", active_mask))
            ).alias("idle"),
            F.datediff(
                "cutoff", F.min(day_masks.earliest_day("month", active_mask))
            ).alias("seen"),
        )
    )
    # Daily probability of activity between the first and last active day, smoothed for short spans.
    activity_rate = F.col("used") / (F.col("seen") - F.col("idle") + 7)
    missed_uses = F.log1p(activity_rate * (F.col("idle") - 1))
    return totals_df.select(
        "cutoff",
        key_col,
        F.lit(1).alias("was_used"),
        *[
            F.log1p(f"used_{window_days}").alias(f"used_{window_days}")
            for window_days in USAGE_WINDOWS
        ],
        F.log("idle").alias("idle"),
        (F.col("idle") / F.col("seen")).alias("idle_share"),
        F.log("seen").alias("seen"),
        F.log(activity_rate).alias("pace"),
        missed_uses.alias("missed_uses"),
        (missed_uses**2).alias("missed_uses_squared"),
    )


def build_lifecycle_features(logs: AccountLogs, cutoffs: Sequence[date]) -> DataFrame:
    """Compute product type, age and closure features for the accounts known at each cutoff."""
    events_df = explode_cutoffs(lifecycle_events(logs), cutoffs).filter(
        "load_date < cutoff AND event_ts < cutoff"
    )
    close_count = F.count_if(F.col(ACCOUNT_STATUS) == "closed")
    return events_df.groupBy("cutoff", ACCOUNT_ID).agg(
        F.lit(1).alias("was_known"),
        *[
            F.bool_or(F.col(ACCOUNT_TYPE) == name).cast("int").alias(name)
            for name in PRODUCT_TYPES
        ],
        F.sign(close_count).alias("has_closed"),
        F.log1p(close_count).alias("closes"),
        F.log(F.datediff("cutoff", F.min("event_ts"))).alias("age"),
        F.log(F.datediff("cutoff", F.max("event_ts"))).alias("since_last_event"),
    )

"""Point-in-time views of daily active users, showing how late-arriving data restates the metric.

The view of day D with a given `delay` uses the rows loaded up to D + delay. Rebuilding the models
for each day would be far too slow. Instead, each row is tagged with the first day whose view
includes it, so that all views can be computed in a single pass.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    TRANSACTION_COUNT,
    DATE_DAY,
    NOT_INFORMED,
    ACCOUNT_STATUS,
    USER_ID,
)
from tenuremart.functions.dates import trunc_to_month
from tenuremart.functions.day_masks import day_mask
from tenuremart.models.history import lifecycle_events
from tenuremart.models.metrics import join_counts_to_spine, build_date_spine
from tenuremart.operators import day_sets
from tenuremart.operators.rows import join_skewed
from tenuremart.operators.spans import merge_spans
from tenuremart.sources.logs import CREATED, TRANSACTIONS, AccountLogs

# Maximum load delay, in days, that each view includes. None means no limit.
VIEW_DELAYS = {"first_reported": 0, "after_repair": 14, "latest": None}


def compute_metric_restatements(logs: AccountLogs, as_of: date) -> DataFrame:
    """Count active users per fact table date for each view in `VIEW_DELAYS`."""
    counts_df = day_sets.count_per_day(
        build_active_days_by_view(logs, VIEW_DELAYS), list(VIEW_DELAYS), DATE_DAY
    )
    return join_counts_to_spine(build_date_spine(counts_df, as_of, "latest"), counts_df)


def build_active_days_by_view(
    logs: AccountLogs, view_delays: Mapping[str, int | None]
) -> DataFrame:
    """Build each user's active day sets, with one bitmask column per view.

    An account's open intervals are aggregated to one bitmask per view and month before the join
    to account holders.
    """
    view_mask = F.coalesce(
        *[F.when(F.col("view") == name, F.col(name)) for name in view_delays]
    )
    usage_df = _build_usage_days_by_view(logs, view_delays).join(
        _build_open_intervals_by_view(logs, view_delays), ACCOUNT_ID
    )
    usage_df = day_sets.between(
        usage_df.withColumn("days", view_mask), usage_df.first_day, usage_df.last_day
    )
    usage_df = day_sets.union_by_key(usage_df, [ACCOUNT_ID, "view"])
    holder_usage_df = join_skewed(
        _build_holder_spans_by_view(logs, view_delays),
        usage_df,
        [ACCOUNT_ID, "view"],
        "inner",
    )
    active_df = day_sets.between(
        holder_usage_df, holder_usage_df.held_from, holder_usage_df.held_to
    ).withColumns(
        {name: F.when(F.col("view") == name, F.col("days")) for name in view_delays}
    )
    return day_sets.union_by_key(active_df, [USER_ID], list(view_delays))


def _first_visible_day(delay: int | None) -> Column:
    """Return the first day whose view includes the row, or null if the delay is unlimited."""
    return F.date_sub("load_date", F.lit(delay).cast("int"))


def _explode_views(df: DataFrame, view_delays: Mapping[str, int | None]) -> DataFrame:
    view_structs = [
        F.struct(
            F.lit(name).alias("view"), _first_visible_day(delay).alias("known_from")
        )
        for name, delay in view_delays.items()
    ]
    return df.select("*", F.inline(F.array(*view_structs)))


def _build_usage_days_by_view(
    logs: AccountLogs, view_delays: Mapping[str, int | None]
) -> DataFrame:
    usage_df = (
        logs[TRANSACTIONS]
        .filter(F.col(TRANSACTION_COUNT) > 0)
        .dropna(subset=["date", ACCOUNT_ID])
    )
    masks = [
        F.when(F.col("date") < _first_visible_day(delay), 0)
        .otherwise(day_mask("date"))
        .alias(name)
        for name, delay in view_delays.items()
    ]
    day_masks_df = usage_df.select(
        ACCOUNT_ID, trunc_to_month("date").alias("month"), *masks
    )
    return day_sets.union_by_key(day_masks_df, [ACCOUNT_ID], list(view_delays))


def _build_open_intervals_by_view(
    logs: AccountLogs, view_delays: Mapping[str, int | None]
) -> DataFrame:
    """Build the date intervals during which each account is open, per view.

    An account is open on a day if no close effective by then follows its latest start. A start is
    effective on its event date and a close on the next day, but neither before it is visible in
    the view.
    """
    is_close = F.col(ACCOUNT_STATUS) == "closed"
    effective_date = F.greatest(
        F.date_add(F.to_date("event_ts"), is_close.cast("int")), "known_from"
    )
    changes_df = (
        _explode_views(
            lifecycle_events(logs).dropna(subset=[ACCOUNT_ID, "event_ts"]), view_delays
        )
        .groupBy(ACCOUNT_ID, "view", effective_date.alias("first_day"))
        .agg(
            F.max(F.when(~is_close, F.col("event_ts"))).alias("latest_start"),
            F.max("event_ts").alias("latest_event"),
        )
    )
    window = Window.partitionBy(ACCOUNT_ID, "view").orderBy("first_day")
    day_before_next_change = F.date_sub(F.lead("first_day").over(window), 1)
    spans_df = changes_df.withColumns(
        {
            "is_open": F.max("latest_start").over(window)
            == F.max("latest_event").over(window),
            "last_day": F.coalesce(day_before_next_change, F.lit(date.max)),
        }
    )
    return merge_spans(spans_df.filter("is_open"), [ACCOUNT_ID, "view"])


def _build_holder_spans_by_view(
    logs: AccountLogs, view_delays: Mapping[str, int | None]
) -> DataFrame:
    """Build the date intervals during which each user holds an account, per view.

    The holder for a creation event is the minimum user id loaded so far, so a late-arriving row
    can change it.
    """
    creations_df = (
        _explode_views(logs[CREATED].filter(F.isnotnull(ACCOUNT_ID)), view_delays)
        .groupBy(
            ACCOUNT_ID, "created_ts", "view", F.col("known_from").alias("held_from")
        )
        .agg(F.min(USER_ID).alias(USER_ID))
    )
    window = Window.partitionBy(ACCOUNT_ID, "created_ts", "view").orderBy("held_from")
    return creations_df.select(
        ACCOUNT_ID,
        "view",
        F.coalesce(F.min(USER_ID).over(window), F.lit(NOT_INFORMED)).alias(USER_ID),
        "held_from",
        F.date_sub(F.lead("held_from").over(window), 1).alias("held_to"),
    ).distinct()

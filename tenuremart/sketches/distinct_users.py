"""Persisted distinct-count sketches of daily (HyperLogLog) and monthly (theta) active users.

Both have 2^14 entries, for a standard error of about 0.8%. Adding a user to a sketch is
idempotent, so late-arriving and duplicate rows need no special handling.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY, USER_ID
from tenuremart.functions.dates import date_range, trunc_to_month, month_diff
from tenuremart.models.calendar import dim_date
from tenuremart.models.metrics import filter_metric_days
from tenuremart.operators import day_sets
from tenuremart.operators.rows import union_all
from tenuremart.sources.relation import DatePartitioning, Relation
from tenuremart.sources.tables import Table, Warehouse

LOG2_ENTRIES = 14

DAILY_SKETCHES = Relation(
    "sketch",
    "active_users_daily",
    "A HyperLogLog sketch of each day's active users, at most 16 kB.",
    f"{DATE_DAY} date, users binary",
    key=(DATE_DAY,),
    partitioning=DatePartitioning(DATE_DAY, "month"),
    stored_as="incremental",
)
MONTHLY_SKETCHES = Relation(
    "sketch",
    "active_users_monthly",
    "A theta sketch of each month's active users, at most 256 kB. These can be intersected.",
    "month date, users binary",
    key=("month",),
    partitioning=DatePartitioning("month"),
    stored_as="incremental",
)


def add_to_daily_sketches(activity_df: DataFrame, warehouse: Warehouse) -> Table:
    """Merge active day sets into the stored daily sketches, creating any that are missing."""
    user_days_df = day_sets.to_days(
        activity_df.withColumn(USER_ID, F.xxhash64(USER_ID)), [USER_ID], DATE_DAY
    )
    sketches_df = user_days_df.groupBy(DATE_DAY).agg(
        F.hll_sketch_agg(USER_ID, LOG2_ENTRIES).alias("users")
    )
    return _merge_sketches(sketches_df, warehouse[DAILY_SKETCHES], F.hll_union_agg)


def add_to_monthly_sketches(activity_df: DataFrame, warehouse: Warehouse) -> Table:
    """Merge active day sets into the stored monthly sketches, creating any that are missing."""
    users_sketch = F.theta_sketch_agg(F.xxhash64(USER_ID), LOG2_ENTRIES)
    sketches_df = activity_df.groupBy("month").agg(users_sketch.alias("users"))
    return _merge_sketches(
        sketches_df,
        warehouse[MONTHLY_SKETCHES],
        lambda column: F.theta_union_agg(column, LOG2_ENTRIES),
    )


def estimate_trailing_active_users(
    sketches_df: DataFrame, windows: Sequence[int], as_of: date
) -> DataFrame:
    """Estimate active users over trailing windows of the given lengths, per fact table date.

    Each sketch is replicated to the few months whose windows can include it, so that each month
    can be aggregated independently.
    """
    first_active_date = sketches_df.agg(F.min(DATE_DAY)).scalar()
    spine_df = filter_metric_days(
        dim_date(sketches_df.sparkSession), first_active_date, as_of
    )
    window_end_dates = date_range(
        F.col(DATE_DAY), F.date_add(DATE_DAY, max(windows) - 1)
    )
    months = F.array_distinct(
        F.transform(window_end_dates, lambda day: trunc_to_month(day))
    )
    replicated_df = sketches_df.select(
        F.explode(months).alias("month"), F.col(DATE_DAY).alias("active_on"), "users"
    )
    joined_df = spine_df.withColumn("month", trunc_to_month(DATE_DAY)).join(
        replicated_df.hint("merge"), "month", "left"
    )

    def estimate_window(window_days: int) -> Column:
        sketch_in_window = F.when(
            F.datediff(DATE_DAY, "active_on").between(0, window_days - 1),
            F.col("users"),
        )
        user_count = F.hll_sketch_estimate(F.hll_union_agg(sketch_in_window, True))
        return F.struct(
            F.lit(window_days).alias("window_days"),
            user_count.alias("approx_active_users"),
        )

    estimates_df = joined_df.groupBy("month", DATE_DAY).agg(
        F.array(*map(estimate_window, windows)).alias("windows")
    )
    return estimates_df.select(DATE_DAY, F.inline("windows"))


def estimate_month_overlaps(sketches_df: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of active users for each pair of months."""
    months_to_latest = month_diff("month", sketches_df.agg(F.max("month")).scalar())
    month_pairs_df = (
        sketches_df.withColumn("distance", months_to_latest)
        .select("month", F.explode(F.sequence(F.lit(0), "distance")).alias("ahead"))
        .filter("ahead > 0")
        .select(
            F.col("month").alias("month_a"),
            F.add_months("month", "ahead").alias("month_b"),
        )
    )
    sketch_pairs_df = month_pairs_df.join(
        sketches_df.toDF("month_b", "b"), "month_b"
    ).join(sketches_df.toDF("month_a", "a"), "month_a")
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", LOG2_ENTRIES))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return sketch_pairs_df.select(
        "month_a",
        "month_b",
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )


def _merge_sketches(
    sketches_df: DataFrame, table: Table, union_agg: Callable[[str], Column]
) -> Table:
    def union_sketches(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined_df = union_all([existing_df, batch_df])
        return combined_df.groupBy(*table.relation.key).agg(
            union_agg("users").alias("users")
        )

    table.merge(sketches_df, union_sketches)
    return table

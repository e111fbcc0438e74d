"""Date span operations. Every window in this module processes at most one row per key and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.functions.dates import date_range
from tenuremart.operators import day_sets


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_step_days: int = 1,
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's overlapping or adjacent (`first_day`, `last_day`) spans (gaps and islands).

    A span extends an island if it starts at most `max_step_days` after the latest preceding
    `last_day`. The `add_up` columns are summed over the spans of each island.
    """
    agg_exprs = [
        F.max("last_day").alias("last_day"),
        *[F.sum(name).alias(name) for name in add_up],
    ]
    per_start_df = (
        spans_df.filter("first_day <= last_day")
        .groupBy(*keys, "first_day")
        .agg(*agg_exprs)
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_start_df.withColumn(
            "_breaks", F.datediff("first_day", prev_max_end) > max_step_days
        )
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("first_day").alias("first_day"), *agg_exprs)
        .drop("_run")
    )


def fill_missing_days(
    counts_df: DataFrame, keys: Sequence[str], day: str, until: date | None = None
) -> DataFrame:
    """Fill gaps in daily counts with zeros, starting from each key's first day.

    The series ends on `until` if given, otherwise on the key's last day.
    """
    if until is not None:
        counts_df = counts_df.filter(F.col(day) <= until)
    measure_cols = [name for name in counts_df.columns if name not in (*keys, day)]
    next_date = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    fill_end_date = F.coalesce(F.date_sub(next_date, 1), F.lit(until), F.col(day))
    filled_df = counts_df.withColumn("_through", fill_end_date).withColumn(
        "_day", F.explode(date_range(F.col(day), F.col("_through")))
    )
    is_original_day = F.col("_day") == F.col(day)
    return filled_df.select(
        *keys,
        F.col("_day").alias(day),
        *[
            F.when(is_original_day, F.col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ],
    )


def count_covering_spans(
    spans_df: DataFrame, until: date, by: Sequence[str] = ()
) -> DataFrame:
    """Count the spans that cover each `day` up to `until`, omitting days with no spans.

    Identical spans are pre-aggregated. The number of distinct spans is bounded by the date range,
    so they are cheap to explode into months and then into days.
    """
    clipped_df = spans_df.withColumn("last_day", F.least("last_day", F.lit(until)))
    span_counts_df = clipped_df.groupBy(*by, "first_day", "last_day").count()
    monthly_groups = day_sets.split_spans_by_month(span_counts_df).groupBy(
        *by, "month", "days"
    )
    daily_df = day_sets.to_days(
        monthly_groups.agg(F.sum("count").alias("count")), [*by, "count"], "day"
    )
    return daily_df.groupBy(*by, "day").agg(F.sum("count").alias("spans"))

"""Sets of days per key, stored as bitmasks with one row per key and calendar month.

A day-set DataFrame has key columns, `month` (the first day of the month) and one or more bitmask
columns, by default `days`. It has up to 31 times fewer rows than a daily table, and sets are
unioned with `bit_or`, which aggregates map-side before the shuffle. Even a hot key is reduced to
one row per month. Exact distinct counts are computed by summing bits.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.functions import day_masks
from tenuremart.functions.dates import trunc_to_month, month_diff, trunc_to_week
from tenuremart.operators.rows import union_all

Aggregate = Callable[[Column], Column]


def union_by_key(
    sets: DataFrame, keys: Sequence[str], mask_cols: Sequence[str] = ("days",)
) -> DataFrame:
    """Union the day sets into one row per key and month."""
    merged_masks = [
        F.coalesce(F.bit_or(name), F.lit(0)).alias(name) for name in mask_cols
    ]
    return sets.groupBy(*keys, "month").agg(*merged_masks)


def from_days_unaggregated(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Convert each row to a single-day set, to be unioned downstream. Null days are dropped."""
    return df.filter(F.isnotnull(day)).select(
        *keys, trunc_to_month(day).alias("month"), day_masks.day_mask(day).alias("days")
    )


def from_days(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Return the set of days on which each key has a row. Null days are dropped."""
    return union_by_key(from_days_unaggregated(df, keys, day), keys)


def from_days_with_exactness(
    keys: Sequence[str], day: str, **named_dfs: DataFrame
) -> DataFrame:
    """Build day sets like `from_days`, with one mask column per named input.

    `is_exact` is true if no input has a duplicate or null day for that key and month.
    """
    single_days = union_all(
        df.select(
            *keys,
            trunc_to_month(day).alias("month"),
            day_masks.day_mask(day).alias(name),
        )
        for name, df in named_dfs.items()
    )
    masks = {name: F.zeroifnull(F.bit_or(name)) for name in named_dfs}
    is_exact = F.count("*") == sum(map(F.bit_count, masks.values()))
    return single_days.groupBy(*keys, "month").agg(
        *[mask.alias(name) for name, mask in masks.items()], is_exact.alias("is_exact")
    )


def join_inexact_months(
    df: DataFrame, day: str, sets: DataFrame, how: str
) -> DataFrame:
    """Keep ('left_semi') or drop ('left_anti') the rows in months that have an inexact set.

    `sets` is the output of `from_days_with_exactness`.
    """
    inexact_months = (
        sets.filter(~F.col("is_exact"))
        .select(F.col("month").alias("_inexact"))
        .distinct()
    )
    return df.join(
        F.broadcast(inexact_months),
        trunc_to_month(day).eqNullSafe(F.col("_inexact")),
        how,
    )


def split_spans_by_month(spans: DataFrame) -> DataFrame:
    """Split each span, from `first_day` to `last_day` inclusive, into one day set per month."""
    monthly_spans = _explode_months(
        spans.filter("first_day <= last_day"), "first_day", "last_day", "month"
    )
    return monthly_spans.withColumn(
        "days", day_masks.span_mask("month", "first_day", "last_day")
    )


def from_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the set of days covered by each key's spans."""
    return union_by_key(split_spans_by_month(spans), keys)


def to_days(
    sets: DataFrame, keys: Sequence[str], day: str, *, arranged: bool = False
) -> DataFrame:
    """Explode each set into one row per day.

    If `arranged` is true, the rows are clustered for a date-partitioned write: each task holds few
    months, sorted by key. The shuffle and sort run before the explode, while the data is small.
    """
    if arranged:
        sets = _cluster_by_month(sets, keys)
    return _explode_days(sets, ["days"]).select(
        F.date_add("month", "_offset").alias(day), *keys
    )


def to_distinct_days(
    sets: DataFrame, keys: Sequence[str], day: str, *, arranged: bool = False
) -> DataFrame:
    """Union the sets by key, then apply `to_days`. One shuffle serves both union and clustering."""
    if not arranged:
        return to_days(union_by_key(sets, keys), keys, day)
    range_partitioned = sets.select(*keys, "month", "days").repartitionByRange(
        "month", *keys
    )
    return to_days(
        union_by_key(range_partitioned, keys).sortWithinPartitions("month", *keys),
        keys,
        day,
    )


def aggregate_values_by_month(
    df: DataFrame, keys: Sequence[str], day: str, value_col: str, agg_func: Aggregate
) -> DataFrame:
    """Build day sets like `from_days`, with an array `value_col` holding each day's aggregate.

    Nulls compare as equal. A null day is retained as the first day of a null month.
    """
    with_offsets = _with_month_offset(df, keys, day, value_col)
    return with_offsets.groupBy(*keys, "month").agg(
        *_mask_and_value_aggregates(value_col, agg_func)
    )


def to_day_values(
    sets: DataFrame,
    keys: Sequence[str],
    day: str,
    value_col: str,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Explode sets like `to_days`, taking each day's value from the array `value_col`."""
    value_index = F.col("_offset")
    if arranged:
        # Compact the array so that only the values of days in the set are shuffled.
        compacted_values = F.expr(
            f"filter({value_col}, (_, n) -> bit_get(days, n) = 1)"
        )
        sets = _cluster_by_month(sets.withColumn(value_col, compacted_values), keys)
        value_index = F.expr("bit_count(days & ((1L << _offset) - 1))")
    return _explode_days(sets, ["days"]).select(
        F.date_add("month", "_offset").alias(day),
        *keys,
        F.get(value_col, value_index).alias(value_col),
    )


def max_per_day(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    value_col: str,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Return the maximum of `value_col` per day and key. Nulls compare as equal.

    The data is shuffled as one row per key and month, and that row's days are output contiguously.
    """
    monthly_values = aggregate_values_by_month(df, keys, day, value_col, F.max)
    return to_day_values(monthly_values, keys, day, value_col, arranged=arranged)


def merge_max_values(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    day: str,
    value_col: str,
) -> DataFrame:
    """Merge `updates` into `existing`, keeping the maximum value per key and day.

    The result has the format of `aggregate_values_by_month`, plus a `changed` mask of the days that
    `updates` added or increased.
    """
    key_type = (
        _with_month_offset(existing, keys, day, value_col)
        .select(*keys, "month")
        .schema.simpleString()
    )

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        # Struct keys of the same type are null-safe, so the join reuses the aggregation's partitioning.
        join_key = F.struct(*keys, "month").cast(key_type).alias("_key")
        return (
            _with_month_offset(df, keys, day, value_col)
            .groupBy(join_key)
            .agg(*_mask_and_value_aggregates(value_col, F.max))
        )

    old_df = aggregate_by_month(existing).toDF("_key", "_old_days", "_old")
    new_df = aggregate_by_month(updates).toDF("_key", "_new_days", "_new")
    max_values_sql = (
        "coalesce(zip_with(_old, _new, (old, new) -> greatest(old, new)), _old, _new)"
    )
    increased_bits_sql = f"transform(_new, (_, n) -> if(get({value_col}, n) <=> get(_old, n), 0L, 1L << n))"
    increased_mask_sql = (
        f"aggregate({increased_bits_sql}, 0L, (mask, bit) -> mask | bit)"
    )
    merged = old_df.join(new_df, "_key", "full").withColumn(
        value_col, F.expr(max_values_sql)
    )
    return merged.selectExpr(
        "_key.*",
        value_col,
        "zeroifnull(_old_days) | zeroifnull(_new_days) AS days",
        f"zeroifnull((_new_days & ~zeroifnull(_old_days)) | {increased_mask_sql}) AS changed",
    )


def between(
    sets: DataFrame, start: Column | date | None, end: Column | date | None
) -> DataFrame:
    """Keep the days from `start` to `end` inclusive. A null bound leaves that side unbounded."""
    range_mask = day_masks.span_mask(
        "month", F.lit(start).cast("date"), F.lit(end).cast("date")
    )
    return sets.withColumn("days", F.col("days").bitwiseAND(range_mask)).filter(
        "days != 0"
    )


def find_first_day(sets: DataFrame) -> DataFrame:
    """Return one row with `first_day`, the earliest day in any set, or null if there is none."""
    return sets.agg(
        F.min(day_masks.earliest_day("month", F.col("days"))).alias("first_day")
    )


def expand_trailing_windows(
    sets: DataFrame, keys: Sequence[str], windows: Mapping[str, int]
) -> DataFrame:
    """For each named window length, mark the days whose trailing window overlaps the key's set.

    The input may have several rows per key and month. Only the latest day in a month's set affects
    subsequent months.
    """
    if min(windows.values()) < 1:
        raise ValueError("A trailing window must be at least one day long.")
    with_latest_day = sets.withColumn(
        "_latest", day_masks.latest_day("month", F.col("days"))
    )
    max_window_end = F.date_add("_latest", max(windows.values()) - 1)
    affected_months = _explode_months(
        with_latest_day, "month", max_window_end, "_reached"
    )

    def build_window_mask(length: int) -> Column:
        same_month_mask = day_masks.stretch("month", F.col("days"), length)
        later_month_mask = day_masks.span_mask(
            "_reached", "_latest", F.date_add("_latest", length - 1)
        )
        return F.when(F.col("_reached") == F.col("month"), same_month_mask).otherwise(
            later_month_mask
        )

    masks = [build_window_mask(length).alias(name) for name, length in windows.items()]
    window_sets = affected_months.select(
        *keys, F.col("_reached").alias("month"), *masks
    )
    return union_by_key(window_sets, keys, list(windows))


def to_spans(sets: DataFrame, keys: Sequence[str], max_step_days: int = 1) -> DataFrame:
    """Split each set into runs of days at most `max_step_days` apart, without a row per day.

    Each run has a `first_day`, a `last_day` and a `day_count` of the days it contains.
    """
    days = F.col("days")
    continuation_mask = day_masks.stretch("month", F.shiftleft(days, 1), max_step_days)
    with_run_starts = sets.withColumn(
        "_starts", days.bitwiseAND(F.bitwise_not(continuation_mask))
    )
    runs = (
        _explode_days(with_run_starts, ["_starts"])
        .withColumn("_later", F.expr("_starts & (-2L << _offset)"))
        .withColumn(
            "days", F.expr("days & (-1L << _offset) & ((_later & -_later) - 1)")
        )
    )
    return runs.select(
        *keys,
        F.date_add("month", "_offset").alias("first_day"),
        day_masks.latest_day("month", days).alias("last_day"),
        F.bit_count(days).alias("day_count"),
    )


def count_per_day(
    sets: DataFrame, mask_cols: Sequence[str], day: str, by: Sequence[str] = ()
) -> DataFrame:
    """For each mask, count the rows that contain each day. Days that are in no set are omitted."""
    counts = (
        _explode_days(sets, mask_cols)
        .groupBy(*by, "month", "_offset")
        .agg(*[F.sum(F.bit_get(name, "_offset")).alias(name) for name in mask_cols])
    )
    return counts.select(*by, F.date_add("month", "_offset").alias(day), *mask_cols)


def count_days_per_week(
    sets: DataFrame, keys: Sequence[str], mask_cols: Sequence[str]
) -> DataFrame:
    """Count the days in each mask per key and `week_start`. Empty weeks are omitted.

    The input must have one row per key and month. It is shuffled by key before the explode, and the
    result keeps that partitioning. A week that spans two of a key's months is emitted by the later
    month, so no per-week aggregation state is held in memory.
    """
    month_window = Window.partitionBy(*keys).orderBy("month")
    has_prev_month = month_diff(F.lag("month").over(month_window), "month") == 1
    has_next_month = month_diff("month", F.lead("month").over(month_window)) == 1

    def align_mask_to_monday(name: str) -> Column:
        prev_mask = F.when(has_prev_month, F.lag(name).over(month_window))
        shift_days = F.dayofmonth(F.date_sub("month", 1)) - F.weekday("month")
        carryover_bits = F.zeroifnull(
            F.call_function("shiftright", prev_mask, shift_days)
        )
        return F.expr(f"{name} << weekday(month)").bitwiseOR(carryover_bits)

    deferred_week_start = F.when(
        has_next_month, trunc_to_week(F.add_months("month", 1))
    )
    weeks = (
        sets.withColumns(
            {
                "_handed_on": deferred_week_start,
                **{name: align_mask_to_monday(name) for name in mask_cols},
            }
        )
        .withColumn("_skipped", F.explode(F.lit([0, 7, 14, 21, 28, 35])))
        .withColumn("week_start", F.date_add(trunc_to_week("month"), "_skipped"))
        .withColumns(
            {name: F.expr(f"({name} >> _skipped) & 127") for name in mask_cols}
        )
        .filter(
            (_union_masks(mask_cols) != 0)
            & ~F.col("week_start").eqNullSafe(F.col("_handed_on"))
        )
    )
    counts = [F.bit_count(name).cast("long").alias(name) for name in mask_cols]
    return weeks.select(*keys, "week_start", *counts)


def _cluster_by_month(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sets.hint("rebalance", "month").sortWithinPartitions("month", *keys)


def _with_month_offset(
    df: DataFrame, keys: Sequence[str], day: str, value_col: str
) -> DataFrame:
    offset = F.zeroifnull(F.dayofmonth(day) - 1)
    return df.select(
        *keys, value_col, trunc_to_month(day).alias("month"), offset.alias("_offset")
    )


def _mask_and_value_aggregates(
    value_col: str, agg_func: Aggregate
) -> tuple[Column, Column]:
    day_values = [
        F.expr(f"if(_offset = {n}, {value_col}, NULL)")
        for n in range(day_masks.MAX_DAYS_IN_MONTH)
    ]
    return F.expr("bit_or(1L << _offset) AS days"), F.array(
        *map(agg_func, day_values)
    ).alias(value_col)


def _index_sequence(length: int) -> Column:
    return F.sequence(F.lit(0), F.lit(length - 1))


def _union_masks(mask_cols: Sequence[str]) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), map(F.col, mask_cols))


def _explode_days(
    sets: DataFrame, mask_cols: Sequence[str], length: int = day_masks.MAX_DAYS_IN_MONTH
) -> DataFrame:
    exploded = sets.withColumn("_offset", F.explode(_index_sequence(length)))
    return exploded.filter(F.bit_get(_union_masks(mask_cols), "_offset") == 1)


def _explode_months(
    df: DataFrame, start: str, end: Column | str, month_col: str
) -> DataFrame:
    exploded = df.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), month_diff(start, end)))
    )
    return exploded.withColumn(month_col, F.add_months(trunc_to_month(start), "_step"))

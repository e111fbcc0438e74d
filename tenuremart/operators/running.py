"""Skew-resistant running aggregates that split hot keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenuremart.operators.rows import union_all
from tenuremart.session import materialize

# Skew threshold: a key or slice with more rows than this is considered hot and is split.
HOT_ROWS = 20_000
SPLITS_PER_HOT_SLICE = 255


class RunningAggregate(NamedTuple):
    """An aggregate function and its input column.

    The function must be able to merge its own partial results: `sum`, `min` or `max`.
    """

    aggregate: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    order_by: Sequence[Column | str],
    descending: bool = False,
    refine_by: Column | None = None,
    distinct: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in `aggregates`, computed over the preceding rows of each key.

    The current row is excluded, so the result is null if there are no preceding rows.

    A plain window would sort a hot key in a single task, so hot keys are detected first and split
    into slices by `slice_by`, such as hours. Slice values must ascend along `order_by` (or descend
    if `descending` is set), with the null slice first. Slices that are still hot are split at
    quantiles of the numeric column `refine_by`. If `distinct` is set, rows are deduplicated first,
    reusing the shuffle that the window requires.
    """
    rows = rows.withColumns({name: spec.value for name, spec in aggregates.items()})
    window_cols = _aggregate_preceding_rows(
        Window.partitionBy(*keys).orderBy(*order_by), aggregates
    )

    def aggregate_per_key(df: DataFrame) -> DataFrame:
        return (df.repartition(*keys).distinct() if distinct else df).withColumns(
            window_cols
        )

    keyed_df = rows.withColumn("_key", F.struct(*keys))
    hot_keys_df = _find_hot_keys(keyed_df, "_key")
    if hot_keys_df.isEmpty():
        return aggregate_per_key(rows)

    hot_keys_df = materialize(hot_keys_df, "hot-keys")
    hot_df = keyed_df.join(hot_keys_df, "_key", "left_semi")
    sliced_df = materialize(hot_df.distinct() if distinct else hot_df, "hot-rows")
    sliced_df = sliced_df.withColumns({"_slice": slice_by, "_cut": F.lit(0)})
    if refine_by is not None:
        sliced_df = _split_hot_slices(sliced_df, refine_by)
    unskewed_df = aggregate_per_key(keyed_df.join(hot_keys_df, "_key", "left_anti"))
    return union_all(
        [
            unskewed_df,
            _accumulate_across_slices(sliced_df, order_by, descending, aggregates),
        ]
    ).select(rows.columns)


def _aggregate_preceding_rows(
    window: WindowSpec, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, Column]:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    return {name: spec.aggregate(name).over(frame) for name, spec in aggregates.items()}


def _find_hot_keys(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).count().filter(F.col("count") > HOT_ROWS).select(column)


def _split_hot_slices(sliced_df: DataFrame, refine_by: Column) -> DataFrame:
    """Set `_cut` to each row's quantile bucket within a hot slice, or to 0 in other slices.

    The approximate quantiles are materialized so that all consumers use the same boundaries.
    """
    sliced_df = sliced_df.withColumns(
        {"_group": F.struct("_key", "_slice"), "_at": refine_by.cast("double")}
    )
    percentiles = [
        n / (SPLITS_PER_HOT_SLICE + 1) for n in range(1, SPLITS_PER_HOT_SLICE + 1)
    ]
    hot_df = sliced_df.join(
        materialize(_find_hot_keys(sliced_df, "_group"), "hot-slices"),
        "_group",
        "left_semi",
    )
    bounds_df = hot_df.groupBy("_group").agg(
        F.percentile_approx("_at", percentiles).alias("_bounds")
    )
    bucket_index = F.array_size(F.filter("_bounds", lambda bound: bound < F.col("_at")))
    sliced_df = sliced_df.join(materialize(bounds_df, "slice-bounds"), "_group", "left")
    return sliced_df.withColumn("_cut", F.zeroifnull(bucket_index)).drop(
        "_group", "_at", "_bounds"
    )


def _accumulate_across_slices(
    sliced_df: DataFrame,
    order_by: Sequence[Column | str],
    descending: bool,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates across slices, shuffling only one subtotal per slice by key.

    The aggregate of all preceding slices is prepended to each slice as a carry-in row, so the
    slices can be processed independently.
    """
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    key_window = Window.partitionBy("_key").orderBy(
        sort_order("_slice"), sort_order("_cut")
    )
    carry_in_df = (
        sliced_df.groupBy("_key", "_slice", "_cut")
        .agg(*[spec.aggregate(name).alias(name) for name, spec in aggregates.items()])
        .withColumns(_aggregate_preceding_rows(key_window, aggregates))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_carried", F.lit(True))
    )
    slice_window = Window.partitionBy("_key", "_slice", "_cut").orderBy(
        F.desc("_carried"), *order_by
    )
    result_df = union_all([sliced_df, carry_in_df]).withColumns(
        _aggregate_preceding_rows(slice_window, aggregates)
    )
    return result_df.filter(F.isnull("_carried"))

"""DataFrame helpers for unions, deduplication and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional weight column: the number of source rows that each row represents.
ROW_WEIGHT = "_stands_for"


def get_row_weight(df: DataFrame) -> Column:
    """Return the `ROW_WEIGHT` column, or a literal 1 if `df` does not have it."""
    return F.col(ROW_WEIGHT) if ROW_WEIGHT in df.columns else F.lit(1)


def count_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key, weighted by `ROW_WEIGHT` if present."""
    return df.groupBy(*keys).agg(F.sum(get_row_weight(df)).alias(output_col))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_and_repartition(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union DataFrames by column name and repartition the result by `keys`.

    Each key must have a bounded number of rows, such as one per day. The inputs are sorted within
    partitions first, so that repeated keys compress well in the shuffle.
    """
    return union_all(df.sortWithinPartitions(*keys) for df in dfs).repartition(*keys)


def deduplicate_by_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_by` values of its first row, sorted ascending, nulls last.

    Uses an aggregate instead of a ranking window, so duplicates are combined before the shuffle.
    """
    sort_key = []
    for name in order_by:
        sort_key += [F.isnull(name).alias(f"{name}_is_null"), F.col(name)]
    min_df = df.groupBy(*keys).agg(F.min(F.struct(*sort_key)).alias("least"))
    return min_df.select(*keys, *[f"least.{name}" for name in order_by])


def prepare_skew_lookup(lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prepare a lookup that is aggregated by the join key for a join with skewed data.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle. An aggregate that is already partitioned by the join key would skip that
    shuffle. Replacing the key with an equivalent expression forces a single shuffle for the join,
    with the rows in their existing order.
    """
    return lookup_df.withColumns({name: F.greatest(name, name) for name in on})


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a lookup aggregated by `on`, allowing AQE to split hot keys across tasks."""
    return df.join(prepare_skew_lookup(lookup_df, on), list(on), how)


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose key is not in `other_df`, treating nulls as equal."""
    other_keys_df = other_df.select(
        *[F.col(name).alias(f"taken_{name}") for name in keys]
    )
    join_condition = [F.col(name).eqNullSafe(F.col(f"taken_{name}")) for name in keys]
    return df.join(other_keys_df, join_condition, "left_anti")


def find_differing_rows(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames.

    If `keys` is given, the inputs are combined with `union_and_repartition`.
    """
    signed_dfs = [
        left_df.withColumn("_sign", F.lit(1)),
        right_df.withColumn("_sign", F.lit(-1)),
    ]
    combined_df = (
        union_and_repartition(signed_dfs, keys) if keys else union_all(signed_dfs)
    )
    net_counts_df = combined_df.groupBy(*left_df.columns).agg(
        F.sum("_sign").alias("_sign")
    )
    return net_counts_df.filter(F.col("_sign") != 0).drop("_sign")

"""Generic data quality checks that apply to any relation."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.operators import day_sets
from tenuremart.operators.rows import count_by, join_skewed, union_all, get_row_weight


def check_not_null(
    rows: DataFrame, column: str, where: Column | str = "true"
) -> DataFrame:
    """Return the rows that match `where` and have a null in `column`."""
    return rows.filter(where).filter(F.isnull(column))


def check_between(
    rows: DataFrame, column: str, min_value: float, max_value: float
) -> DataFrame:
    """Return the rows where `column` is outside the inclusive bounds. Nulls are ignored."""
    return rows.filter(~F.col(column).between(min_value, max_value))


def check_no_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys with their `row_count`. Nulls compare as equal."""
    return count_by(rows, keys, "row_count").filter("row_count > 1")


def check_no_duplicate_days(
    rows: DataFrame, day: str, keys: Sequence[str]
) -> DataFrame:
    """Return duplicate (day, keys) combinations, like `check_no_duplicates` but for daily data.

    A key has a duplicate only if its row count exceeds its distinct day count for the month. Only
    months with such a key are counted per day, and even those are shuffled as one row per key.
    Finding those months needs only key hashes: a collision just causes an extra month to be counted.
    """
    hashed_day_sets = day_sets.from_days_with_exactness(
        ["_hash"], day, days=rows.withColumn("_hash", F.xxhash64(*keys))
    )
    candidates = day_sets.join_inexact_months(rows, day, hashed_day_sets, "left_semi")
    weighted = candidates.withColumn("row_count", get_row_weight(rows))
    counts_by_month = day_sets.aggregate_values_by_month(
        weighted, keys, day, "row_count", F.sum
    )
    return day_sets.to_day_values(counts_by_month, keys, day, "row_count").filter(
        "row_count > 1"
    )


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate values of `column` with their `row_count`. Nulls are ignored."""
    return check_no_duplicates(rows.filter(F.isnotnull(column)), [column])


def find_duplicate_variants(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and number of distinct rows (`variants`).

    One variant means harmless exact duplicates; more than one means conflicting records.
    """
    return (
        count_by(rows, rows.columns, "row_count")
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("variants"))
        .filter("row_count > 1")
    )


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Return the values not in `accepted` with their `row_count`. Nulls are ignored."""
    is_invalid = F.isnotnull(column) & ~F.col(column).isin(list(accepted))
    return count_by(rows.filter(is_invalid), [column], "row_count")


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return foreign keys missing from `parent` with their `row_count`. Nulls are ignored."""
    child_keys = count_by(child.filter(F.isnotnull(column)), [column], "row_count")
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return child_keys.join(parent_keys, column, "left_anti")


def find_orphans(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the full child rows that fail `check_relationships`."""
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    non_null_rows = child.filter(F.isnotnull(column))
    return join_skewed(non_null_rows, parent_keys, [column], "left_anti").select(
        child.columns
    )


def compare_row_counts(
    rows: DataFrame, other: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `row_count` and `other_row_count` per key, or in total if no keys are given."""
    combined = union_all(
        [
            rows.select(*keys, get_row_weight(rows).alias("row_count")),
            other.select(*keys, get_row_weight(other).alias("other_row_count")),
        ]
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "other_row_count")
    ]
    return combined.groupBy(*keys).agg(*totals)


def check_row_counts(
    rows: DataFrame, other: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `compare_row_counts` where the two counts differ."""
    return compare_row_counts(rows, other, keys).filter("row_count != other_row_count")

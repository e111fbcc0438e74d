"""Approximate usage distributions: quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, USER_ID
from tenuremart.functions.dates import trunc_to_month
from tenuremart.models.staging import stage_transactions
from tenuremart.operators.rows import union_all
from tenuremart.sources.logs import ALL_LOGS, CREATED, AccountLogs

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Counters per unit of 1 / min_share. Keeps the sketch's error below a tenth of min_share.
COUNTERS_PER_HEAVY_HITTER = 40

# Maximum number of partial sketches in the final merge. Each covers a subset of the scan tasks.
SKETCH_GROUPS = 1024


def estimate_monthly_usage_quantiles(
    transactions_df: DataFrame, sketch_size: int = 4096
) -> DataFrame:
    """Count accounts with usage and estimate quantiles of their transaction counts, per month.

    Quantiles come from an integer KLL sketch, so each is an observed value. At the default sketch
    size, the normalized rank error is within 0.1% with high probability.
    """
    valid_df = transactions_df.filter(F.col(TRANSACTION_COUNT) > 0).dropna(
        subset=["date", ACCOUNT_ID]
    )
    usage_df = (
        stage_transactions(valid_df)
        .groupBy(ACCOUNT_ID, trunc_to_month("date").alias("month_start"))
        .agg(F.try_sum(TRANSACTION_COUNT).alias("usage"))
    )
    monthly_sketches_df = usage_df.groupBy("month_start").agg(
        F.count("*").alias("accounts"),
        F.when(
            F.count("usage") > 0, F.kll_sketch_agg_bigint("usage", sketch_size)
        ).alias("sketch"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return monthly_sketches_df.select("month_start", "accounts", *quantiles)


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find the values in more than `min_share` of the non-null rows with a frequent-items sketch.

    There are no false negatives, and no value below half of `min_share` is reported. The data is
    scanned once with a fixed number of counters per task, and sketches are merged in two levels.
    """
    num_counters = math.ceil(COUNTERS_PER_HEAVY_HITTER / min_share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(num_counters)
    )
    partial_sketches_df = (
        df.filter(F.isnotnull(column))
        .select(column, (F.spark_partition_id() % SKETCH_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    candidates = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
    )
    # Group by a constant so that empty tasks emit no partial sketch, which Spark cannot handle.
    global_group = partial_sketches_df.groupBy(F.lit(True))
    summary_df = global_group.agg(
        candidates.alias("candidates"), F.sum("rows").alias("total_rows")
    )
    return (
        summary_df.select(F.inline("candidates"), "total_rows")
        .toDF("key_value", "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def heavy_keys(logs: AccountLogs, min_share: float = 0.01) -> DataFrame:
    """Find heavy-hitter users in the creation log and heavy-hitter accounts in the other three."""
    return union_all(
        find_heavy_hitters(
            logs[log], USER_ID if log is CREATED else ACCOUNT_ID, min_share
        ).select(F.lit(log.name).alias("source_table"), "*")
        for log in ALL_LOGS
    )

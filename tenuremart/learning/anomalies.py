"""Detect anomalies in daily transaction counts against per-account baselines.

An account's positive counts are modelled as log-normal. Each count is scored against a
leave-one-out baseline, so a spike cannot mask itself by inflating the variance. Estimates for
accounts with little history are regularised with global statistics across all accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT
from tenuremart.functions.labels import first_matching_label
from tenuremart.sources.relation import Relation

# Counts at or above this limit, like negative counts, are caused by 32-bit counter overflow.
COUNTER_LIMIT = 2**31 - 1

# Weight of the pooled variance prior in days of observations, and the variance floor.
PRIOR_DAYS = 10
MIN_VARIANCE = 0.05

USAGE_BASELINES = Relation(
    "model",
    "usage_baselines",
    "For each account, the number, sum and sum of squares of the logs of its plausible counts.",
    f"{ACCOUNT_ID} string, days bigint, total double, squares double",
    key=(ACCOUNT_ID,),
)


def usage_baselines(staged_df: DataFrame) -> DataFrame:
    """Compute per-account sufficient statistics for the mean and variance of log counts."""
    return (
        staged_df.filter(_is_valid_count())
        .groupBy(ACCOUNT_ID)
        .agg(
            F.count("*").alias("days"),
            F.sum(F.log(TRANSACTION_COUNT)).alias("total"),
            F.sum(F.log(TRANSACTION_COUNT) ** 2).alias("squares"),
        )
    )


def score_usage(
    staged_df: DataFrame, baselines_df: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add `typical_count`, `score` and `finding` to the same counts used to build the baselines.

    The score is the absolute z-score of the log count, or 0 for a day with no activity.
    The finding is 'counter_fault', 'burst', 'slump', or null for a normal day.
    """
    account_mean = F.col("total") / F.col("days")
    global_stats = baselines_df.agg(
        F.zeroifnull(F.avg(account_mean)).alias("mean"),
        F.zeroifnull(F.var_pop(account_mean)).alias("between"),
        F.zeroifnull(
            F.try_divide(
                F.sum(F.col("squares") - account_mean * F.col("total")),
                F.sum(F.col("days") - 1),
            )
        ).alias("within"),
    ).first()

    valid_log_count = F.when(_is_valid_count(), F.log(TRANSACTION_COUNT))
    leave_one_out_df = staged_df.join(baselines_df, ACCOUNT_ID, "left").withColumns(
        {
            "days": F.zeroifnull("days") - valid_log_count.isNotNull().cast("int"),
            "total": F.zeroifnull("total") - F.zeroifnull(valid_log_count),
            "squares": F.zeroifnull("squares") - F.zeroifnull(valid_log_count**2),
        }
    )
    num_days = F.col("days")
    log_mean = F.coalesce(F.try_divide("total", num_days), F.lit(global_stats.mean))
    sum_sq_deviations = (
        F.col("squares") - log_mean * F.col("total") + PRIOR_DAYS * global_stats.within
    )
    variance = F.greatest(
        sum_sq_deviations / (num_days + PRIOR_DAYS - 1), F.lit(MIN_VARIANCE)
    )
    variance_of_mean = F.coalesce(
        F.try_divide(variance, num_days), F.lit(global_stats.between)
    )
    log_observed = F.log(
        F.when(F.col(TRANSACTION_COUNT) < 0, COUNTER_LIMIT).otherwise(
            F.col(TRANSACTION_COUNT)
        )
    )
    z_score = F.zeroifnull(
        F.abs(log_observed - log_mean) / F.sqrt(variance + variance_of_mean)
    )

    is_outlier = F.col("score") > threshold
    anomaly_rules = {
        "counter_fault": (F.col(TRANSACTION_COUNT) != 0) & ~_is_valid_count(),
        "burst": is_outlier & (F.col(TRANSACTION_COUNT) > F.col("typical_count")),
        "slump": is_outlier,
    }
    scored_df = leave_one_out_df.select(
        *staged_df.columns,
        F.exp(log_mean).alias("typical_count"),
        z_score.alias("score"),
    )
    return scored_df.withColumn("finding", first_matching_label(anomaly_rules))


def _is_valid_count() -> Column:
    return F.col(TRANSACTION_COUNT).between(1, COUNTER_LIMIT - 1)

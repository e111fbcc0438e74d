"""Churn risk models for account closure and user lapse (no further transactions).

Both models train on earlier cutoffs whose labels were known before the prediction cutoff. The
actual outcome is returned with each prediction for evaluation only and never reaches the model.

`training_cutoffs` is the number of earlier cutoffs, spaced one horizon apart, that supply labelled
examples. Each example's features use the full history before its cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, USER_ID
from tenuremart.functions.day_masks import earliest_day, latest_day
from tenuremart.learning import classifier
from tenuremart.learning.features import (
    build_point_in_time_usage,
    build_lifecycle_features,
    explode_cutoffs,
    build_usage_features,
)
from tenuremart.models.accounts import build_compact_dimension
from tenuremart.models.activity import active_days, attribute_activity_to_users
from tenuremart.models.coverage import build_coverage_from_logs
from tenuremart.operators import day_sets
from tenuremart.session import materialize
from tenuremart.sources.logs import CLOSED, TRANSACTIONS, AccountLogs

CLOSURE_HORIZON_DAYS = 30
LAPSE_HORIZON_DAYS = 14
RECENTLY_ACTIVE_DAYS = 28
TRAINING_CUTOFFS = 8


def closure_risk(
    logs: AccountLogs,
    cutoff: date,
    model_path: str,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the `risk` of closure within 30 days for each account open at the cutoff."""
    known_logs = logs.known_before(cutoff)
    past_cutoffs = _get_training_cutoffs(cutoff, CLOSURE_HORIZON_DAYS, training_cutoffs)
    cutoffs = [*past_cutoffs, cutoff]
    usage_features = build_usage_features(
        build_point_in_time_usage(known_logs[TRANSACTIONS], cutoffs),
        ACCOUNT_ID,
        cutoffs,
    )
    features = build_lifecycle_features(known_logs, cutoffs).join(
        usage_features, ["cutoff", ACCOUNT_ID], "full"
    )
    return _train_and_predict(
        features,
        build_closure_labels(known_logs, past_cutoffs),
        build_closure_labels(logs, [cutoff]),
        model_path,
    )


def lapse_risk(
    logs: AccountLogs,
    cutoff: date,
    model_path: str,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict the `risk` of 14 inactive days for each user active in the 28 days before `cutoff`."""
    known_logs = logs.known_before(cutoff)
    past_cutoffs = _get_training_cutoffs(cutoff, LAPSE_HORIZON_DAYS, training_cutoffs)
    cutoffs = [*past_cutoffs, cutoff]
    known_activity = materialize(
        attribute_activity_to_users(
            build_point_in_time_usage(known_logs[TRANSACTIONS], cutoffs),
            build_coverage_from_logs(known_logs),
        ),
        "known-activity",
    )
    in_label_window = F.col("date").between(
        cutoff - timedelta(days=RECENTLY_ACTIVE_DAYS),
        cutoff + timedelta(days=LAPSE_HORIZON_DAYS),
    )
    activity = active_days(
        logs[TRANSACTIONS].filter(in_label_window), build_coverage_from_logs(logs)
    )
    return _train_and_predict(
        build_usage_features(known_activity, USER_ID, cutoffs),
        build_lapse_labels(known_activity, past_cutoffs),
        build_lapse_labels(activity, [cutoff]),
        model_path,
    )


def build_closure_labels(logs: AccountLogs, cutoffs: Sequence[date]) -> DataFrame:
    """Return the accounts open at each cutoff, labelled with `closed_soon`."""
    open_at_cutoff = explode_cutoffs(build_compact_dimension(logs), cutoffs).filter(
        "valid_from_at < cutoff AND (is_current OR valid_to_at >= cutoff)"
    )
    days_to_closure = F.datediff("closed_ts", "cutoff")
    closures = (
        explode_cutoffs(logs[CLOSED], cutoffs)
        .filter(days_to_closure.between(0, CLOSURE_HORIZON_DAYS - 1))
        .select("cutoff", ACCOUNT_ID, F.lit(True).alias("closed_soon"))
    )
    accounts = open_at_cutoff.select("cutoff", ACCOUNT_ID).distinct()
    return accounts.join(closures.distinct(), ["cutoff", ACCOUNT_ID], "left").fillna(
        False
    )


def build_lapse_labels(activity: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the users who were recently active at each cutoff, labelled with `lapsed`."""
    window_activity = day_sets.between(
        explode_cutoffs(activity, cutoffs),
        F.date_sub("cutoff", RECENTLY_ACTIVE_DAYS),
        F.date_add("cutoff", LAPSE_HORIZON_DAYS - 1),
    )
    users = window_activity.groupBy("cutoff", USER_ID).agg(
        (F.min(earliest_day("month", F.col("days"))) < F.col("cutoff")).alias(
            "was_active"
        ),
        (F.max(latest_day("month", F.col("days"))) < F.col("cutoff")).alias("lapsed"),
    )
    return users.filter("was_active").drop("was_active")


def _get_training_cutoffs(cutoff: date, horizon_days: int, count: int) -> list[date]:
    if count < 1:
        raise ValueError("At least one training cut-off is needed.")
    return [cutoff - timedelta(days=horizon_days * n) for n in range(1, count + 1)]


def _train_and_predict(
    features: DataFrame,
    train_labels: DataFrame,
    test_labels: DataFrame,
    model_path: str,
) -> DataFrame:
    """Train on `train_labels` and score `test_labels`. Both have (cutoff, key, label) columns."""
    *join_keys, label_col = train_labels.columns
    features = materialize(features, "features")
    classifier.train(
        LogisticRegression(regParam=0.003, maxIter=30),
        train_labels.withColumnRenamed(label_col, "label").join(
            features, join_keys, "left"
        ),
        [name for name in features.columns if name not in join_keys],
        classes=2,
        path=model_path,
    )
    scored = classifier.score(test_labels.join(features, join_keys, "left"), model_path)
    return scored.select(*join_keys[1:], F.col("chances")[1].alias("risk"), label_col)

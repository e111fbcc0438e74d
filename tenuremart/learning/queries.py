"""ML jobs that run directly on a directory of raw logs. Models are saved to shared scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.defaults import AS_OF, PREDICTION_CUTOFF
from tenuremart.learning import account_types, anomalies, forecast, risk, segments
from tenuremart.models.activity import active_days, build_activity_from_logs
from tenuremart.models.coverage import build_coverage_from_logs
from tenuremart.models.queries import write_and_read_back
from tenuremart.models.staging import stage_transactions
from tenuremart.session import materialize, new_scratch_path
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs


def closure_risk_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = PREDICTION_CUTOFF,
    training_cutoffs: int = risk.TRAINING_CUTOFFS,
) -> DataFrame:
    """Train on past closures and predict which open accounts will close in the next 30 days."""
    logs = AccountLogs.at(spark, source_dir)
    model_path = new_scratch_path(spark, "model")
    return risk.closure_risk(logs, cutoff, model_path, training_cutoffs)


def lapse_risk_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = PREDICTION_CUTOFF,
    training_cutoffs: int = risk.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict which recently active users will make no transactions in the next two weeks."""
    logs = AccountLogs.at(spark, source_dir)
    model_path = new_scratch_path(spark, "model")
    return risk.lapse_risk(logs, cutoff, model_path, training_cutoffs)


def active_users_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Forecast two weeks of daily active users per cohort, alongside the actual counts."""
    return forecast.forecast_cohorts(
        build_activity_from_logs(AccountLogs.at(spark, source_dir)), cutoff
    )


def user_habit_segments(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2024, 1, 1),
    last: date = AS_OF,
) -> DataFrame:
    """Cluster users into four segments by their weekday and weekend activity rates."""
    logs = AccountLogs.at(spark, source_dir)
    transactions = logs[TRANSACTIONS].filter(F.col("date").between(first, last))
    activity = active_days(transactions, build_coverage_from_logs(logs))
    rates = materialize(segments.habit_rates(activity, first, last), "habit-rates")
    centroids = write_and_read_back(
        segments.SEGMENT_CENTROIDS, segments.fit_centroids(rates)
    )
    return segments.assign_segments(rates, centroids)


def account_type_imputation(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train a classifier on usage and lifecycle features to impute unknown account types."""
    logs = AccountLogs.at(spark, source_dir)
    model_path = new_scratch_path(spark, "model")
    suggestions = account_types.suggest_types(logs, as_of, model_path)
    return write_and_read_back(account_types.TYPE_SUGGESTIONS, suggestions)


def usage_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a daily usage baseline per account and score every row without nulls against it."""
    complete_rows = TRANSACTIONS.read(spark, source_dir).drop("load_date").dropna()
    staged = materialize(stage_transactions(complete_rows), "counts")
    baselines = write_and_read_back(
        anomalies.USAGE_BASELINES, anomalies.usage_baselines(staged)
    )
    return anomalies.score_usage(staged, baselines)

"""Tests for the ML models: holdout accuracy and absence of data leakage."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, USER_ID
from tenuremart.defaults import AS_OF, PREDICTION_CUTOFF
from tenuremart.learning import account_types, anomalies, queries, risk, segments, sql
from tenuremart.learning.features import build_point_in_time_usage, build_usage_features
from tenuremart.learning.forecast import forecast_cohorts
from tenuremart.models.activity import build_activity_from_logs
from tenuremart.models.relations import STG_TRANSACTIONS
from tenuremart.models.sql import USER_ACTIVITY
from tenuremart.operators import day_sets
from tenuremart.session import create_small_dataframe
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs
from tests.bank import jan, with_load_date
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql

pytestmark = pytest.mark.slow


def compute_roc_auc(scored_pdf, label_col):
    num_positives = scored_pdf[label_col].sum()
    u_statistic = (
        scored_pdf.risk.rank()[scored_pdf[label_col]].sum()
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(scored_pdf) - num_positives))


@pytest.mark.parametrize(
    "query, statement, least_area",
    [
        (queries.closure_risk_model, sql.CLOSURE_LABELS, 0.66),
        (queries.lapse_risk_model, sql.LAPSE_LABELS, 0.8),
    ],
    ids=["closure", "lapse"],
)
def test_risk_model_meets_minimum_roc_auc(
    spark, larger_sample_dir, query, statement, least_area
):
    result_df = query(spark, larger_sample_dir)
    assert_matches_sql(result_df.drop("risk"), statement, larger_sample_dir)
    scored_pdf = result_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert compute_roc_auc(scored_pdf, result_df.columns[-1]) >= least_area


@pytest.mark.parametrize(
    "model, statement",
    [(risk.closure_risk, sql.CLOSURE_LABELS), (risk.lapse_risk, sql.LAPSE_LABELS)],
    ids=["closure", "lapse"],
)
def test_risk_scores_use_only_pre_cutoff_rows(
    spark, dirty_dir, tmp_path, model, statement
):
    logs = AccountLogs.at(spark, dirty_dir)
    full_df = model(logs, PREDICTION_CUTOFF, str(tmp_path / "full"))
    assert_matches_sql(full_df.drop("risk"), statement, dirty_dir)
    full_scores = {key: score for key, score, _ in collect_rows(full_df)}
    pre_cutoff_df = model(
        logs.known_before(PREDICTION_CUTOFF), PREDICTION_CUTOFF, str(tmp_path / "blind")
    )
    pre_cutoff_scores = {
        key: score
        for key, score, _ in collect_rows(pre_cutoff_df)
        if key in full_scores
    }
    assert len(pre_cutoff_scores) > 5 and pre_cutoff_scores == pytest.approx(
        {k: full_scores[k] for k in pre_cutoff_scores}, abs=1e-6
    )


@pytest.mark.parametrize("cutoff", [PREDICTION_CUTOFF, date(2023, 11, 1)])
def test_forecast_beats_seasonal_naive_baseline(spark, larger_sample_dir, cutoff):
    cohort_by_user, actual_counts = {}, Counter()
    for day, user in sorted(collect_rows(run_sql(USER_ACTIVITY, larger_sample_dir))):
        actual_counts[cohort_by_user.setdefault(user, day.replace(day=1)), day] += 1
    forecast_rows = collect_rows(
        queries.active_users_forecast(spark, larger_sample_dir, cutoff)
    )
    cohort_months = sorted(
        {month for month in cohort_by_user.values() if (cutoff - month).days > 31}
    )
    baseline_days = {
        cutoff + timedelta(n): cutoff + timedelta(n % 7 - 7) for n in range(14)
    }
    assert sorted((month, day, users) for month, day, _, users in forecast_rows) == [
        (month, day, actual_counts[month, day])
        for month in cohort_months
        for day in baseline_days
    ]
    forecast_error = sum(
        abs(forecast - users) for _, _, forecast, users in forecast_rows
    )
    baseline_error = sum(
        abs(actual_counts[month, baseline_days[day]] - users)
        for month, day, _, users in forecast_rows
    )
    assert forecast_error < baseline_error


def test_forecast_captures_weekly_seasonality_from_sparse_history(spark):
    rows = [("on mondays", jan(day)) for day in range(1, 120, 7)] + [
        ("only once", jan(40))
    ]
    activity_df = create_small_dataframe(spark, rows, f"{USER_ID} string, day date")
    forecast_rows = collect_rows(
        forecast_cohorts(
            day_sets.from_days(activity_df, [USER_ID], "day"), date(2024, 5, 1)
        )
    )
    *other_rows, monday, next_monday = sorted(forecast_rows, key=lambda row: row[2])
    assert {monday[:2], next_monday[:2]} == {
        (jan(1), date(2024, 5, day)) for day in (6, 13)
    }
    assert len(other_rows) == 26 and all(
        0 <= row[2] < monday[2] / 2 for row in other_rows
    )


def test_usage_features_cover_full_history(logs_of):
    logs = logs_of(
        {TRANSACTIONS: with_load_date((jan(-999), "a", 1), (jan(-399), "a", 1))}
    )
    features_df = build_usage_features(
        build_point_in_time_usage(logs[TRANSACTIONS], [jan(1)]), ACCOUNT_ID, [jan(1)]
    )
    assert_rows_equal(
        features_df.select("was_used", F.exp("idle"), F.exp("seen")),
        [(1, 400.0, 1000.0)],
    )


def test_forecast_uses_only_pre_cutoff_activity(spark, sample_dir):
    activity_df = build_activity_from_logs(AccountLogs.at(spark, sample_dir))
    pre_cutoff_df = day_sets.between(
        activity_df, None, PREDICTION_CUTOFF - timedelta(days=1)
    )
    full_forecast, pre_cutoff_forecast = (
        [
            row[2]
            for row in sorted(collect_rows(forecast_cohorts(df, PREDICTION_CUTOFF)))
        ]
        for df in (activity_df, pre_cutoff_df)
    )
    assert min(full_forecast) >= 0 and full_forecast == pytest.approx(
        pre_cutoff_forecast, abs=1e-4
    )


def test_four_segments_explain_most_activity_rate_variance(spark, larger_sample_dir):
    result_df = queries.user_habit_segments(spark, larger_sample_dir)
    assert_matches_sql(result_df.drop("segment"), sql.HABIT_RATES, larger_sample_dir)
    users_pdf = result_df.toPandas()
    rates_pdf = users_pdf[list(segments.RATE_COLUMNS)]
    within_cluster_sse = (
        ((rates_pdf - rates_pdf.groupby(users_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(users_pdf.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.2 * ((rates_pdf - rates_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_new_users_are_assigned_to_nearest_centroid_with_few_clusters(spark):
    schema = "weekday_rate double, weekend_rate double"
    centroids = segments.fit_centroids(
        create_small_dataframe(spark, [(1.0, 1.0), (0.1, 0.0)] * 3, schema)
    )
    assigned_df = segments.assign_segments(
        create_small_dataframe(spark, [(0.2, 0.2), (0.9, 0.6)], schema), centroids
    )
    assert_rows_equal(assigned_df, [(0.2, 0.2, 0), (0.9, 0.6, 1)])


def test_type_imputation_beats_majority_class_baseline(spark, larger_sample_dir):
    result_df = queries.account_type_imputation(spark, larger_sample_dir)
    assert_matches_sql(
        result_df.drop("predicted_type"), sql.ACCOUNTS_TO_CLASSIFY, larger_sample_dir
    )
    accounts_pdf = result_df.toPandas()
    assert accounts_pdf.predicted_type.notna().all()
    holdout_pdf = accounts_pdf.dropna()
    baseline_accuracy = holdout_pdf.known_type.value_counts(normalize=True).max()
    assert (
        holdout_pdf.known_type == holdout_pdf.predicted_type
    ).mean() >= baseline_accuracy + 0.1


def test_account_type_features_have_no_label_leakage(spark, dirty_dir):
    logs = AccountLogs.at(spark, dirty_dir)
    relabeled_logs = AccountLogs(
        lambda log: logs[log].withColumn("account_type", F.lit("uk_retail"))
    )
    profile_dfs = [
        account_types.account_profiles(source_logs, AS_OF)
        for source_logs in (logs, relabeled_logs)
    ]
    assert_rows_equal(*[df.drop("known_type") for df in profile_dfs])


def test_anomaly_scores_use_per_account_baselines(spark):
    low_volume_rows = [(jan(day), "quiet", 1 + day % 3) for day in range(1, 41)]
    high_volume_rows = [(jan(day), "busy", 400 + day % 5 * 50) for day in range(1, 41)]
    edge_cases = [
        (jan(41), "quiet", 500),
        (jan(42), "quiet", 2**32 - 1),
        (jan(43), "quiet", -1),
    ]
    edge_cases += [(jan(41), "busy", 2), (jan(42), "busy", 0), (jan(1), "new", 20)]
    staged_df = create_small_dataframe(
        spark, low_volume_rows + high_volume_rows + edge_cases, STG_TRANSACTIONS.columns
    )
    scored_df = anomalies.score_usage(staged_df, anomalies.usage_baselines(staged_df))
    expected_findings = ["burst", "counter_fault", "counter_fault", "slump"]
    assert_rows_equal(
        scored_df.where("finding IS NOT NULL OR NOT score <= 4").drop(
            "typical_count", "score"
        ),
        [
            (*row, finding)
            for row, finding in zip(edge_cases, expected_findings, strict=False)
        ],
    )


def test_anomaly_rate_is_low_on_sample_data(spark, sample_dir):
    scored_pdf = queries.usage_anomaly_scores(spark, sample_dir).toPandas()
    assert (
        scored_pdf.score >= 0
    ).all() and 0 < scored_pdf.finding.notna().mean() < 0.01


@pytest.mark.parametrize(
    "query",
    [
        queries.closure_risk_model,
        queries.active_users_forecast,
        queries.user_habit_segments,
        queries.account_type_imputation,
        queries.usage_anomaly_scores,
    ],
)
def test_empty_logs_produce_no_predictions(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), [])

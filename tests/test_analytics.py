"""Tests for the analytics queries, covering parity with reference SQL and edge cases."""

from datetime import timedelta

from tenuremart.analytics import queries, sql
from tenuremart.analytics.engagement import (
    compare_to_prior_year,
    compute_eligible_only_metrics,
)
from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.coverage import build_coverage_from_logs
from tenuremart.models.lookups import join_accounts_as_of, with_account_key
from tenuremart.models.relations import FCT_METRICS
from tenuremart.session import create_small_dataframe
from tenuremart.sources.logs import CREATED, LOOKUPS, TRANSACTIONS
from tests.bank import jan, make_valid_sources, write_sources
from tests.compare import assert_matches_sql, assert_rows_equal, parametrize_queries


@parametrize_queries(
    {
        queries.accounts_as_of: sql.ACCOUNTS_AS_OF,
        queries.current_accounts: sql.CURRENT_ACCOUNTS,
        queries.periods_with_calendar: sql.PERIODS_WITH_CALENDAR,
        queries.dim_user_build: sql.USER_DIMENSION,
        queries.transactions_with_account_key: sql.KEYED_TRANSACTIONS,
        queries.user_open_spans: sql.USER_OPEN_SPANS,
        queries.account_flows_daily: sql.ACCOUNT_FLOWS,
        queries.account_survival_curve: sql.SURVIVAL_CURVE,
        queries.dormant_accounts: sql.DORMANT_ACCOUNTS,
        queries.user_metrics_eligible_only: sql.ELIGIBLE_ONLY_METRICS,
        queries.rolling_active_windows: sql.ROLLING_ACTIVE_USERS,
        queries.active_rate_by_account_type: sql.METRICS_BY_TYPE,
        queries.active_rate_by_signup_cohort: sql.METRICS_BY_COHORT,
        queries.active_users_calendar_rollup: sql.CALENDAR_ROLLUP,
        queries.metrics_prior_year: sql.PRIOR_YEAR,
        queries.cohort_retention_monthly: sql.MONTHLY_RETENTION,
        queries.growth_accounting_weekly: sql.WEEKLY_GROWTH,
        queries.engagement_state_projection: sql.STATE_PROJECTION,
        queries.linked_user_groups: sql.LINKED_USER_GROUPS,
    }
)
def test_query_matches_reference_sql(spark, source_dir, query, statement):
    assert_matches_sql(query(spark, source_dir), statement, source_dir)


@parametrize_queries(
    {
        queries.engagement_state_projection: sql.STATE_PROJECTION,
        queries.linked_user_groups: sql.LINKED_USER_GROUPS,
    }
)
def test_query_matches_reference_sql_on_empty_logs(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)


def test_as_of_join_includes_period_start_and_excludes_end(spark, logs_of):
    epsilon = timedelta(microseconds=1)
    timestamps = [
        jan(3, 10) - epsilon,
        jan(3, 10),
        jan(5, 18) - epsilon,
        jan(5, 18),
        None,
    ]
    lookups_df = create_small_dataframe(
        spark, [(i, "a2", ts) for i, ts in enumerate(timestamps)], LOOKUPS.columns
    )
    actual_df = join_accounts_as_of(
        lookups_df,
        build_dimension_from_logs(logs_of(make_valid_sources())),
        "lookup_ts",
    )
    assert_rows_equal(
        actual_df.select("lookup_id", "matching_rows", "user_id_hashed"),
        [(0, 0, None), (1, 1, "u1"), (2, 1, "u1"), (3, 0, None), (4, 0, None)],
    )


def test_account_key_uses_later_period_on_same_day_close_and_reopen(spark, logs_of):
    account_days = [
        (jan(1), "a4"),
        (jan(5), "a4"),
        (jan(6), "a4"),
        (jan(4), "a3"),
        (jan(5), "a3"),
    ]
    df = create_small_dataframe(
        spark, account_days, "date date, account_id_hashed string"
    )
    expected_starts = [None, jan(2, 12), jan(6, 15), jan(2, 8), None]
    assert_rows_equal(
        with_account_key(
            df, build_dimension_from_logs(logs_of(make_valid_sources()))
        ).drop("account_sk"),
        [
            (*row, start)
            for row, start in zip(account_days, expected_starts, strict=True)
        ],
    )


def test_eligible_active_users_exclude_users_with_no_open_account(logs_of):
    logs = logs_of(make_valid_sources())
    metrics_df = compute_eligible_only_metrics(
        logs[TRANSACTIONS], build_coverage_from_logs(logs), jan(12)
    )
    assert_rows_equal(
        metrics_df.filter(metrics_df.date_day.between(jan(5), jan(9))).select(
            "seven_day_active_users"
        ),
        [(1,), (2,), (2,), (2,), (3,)],
    )


def test_prior_year_comparison_matches_by_date_despite_fact_table_gaps(spark):
    rows = [
        (jan(1), 0, 2, 4, 0.5),
        (jan(365), 0, 3, 4, 0.75),
        (jan(372), 0, 1, 4, 0.25),
    ]
    actual_df = compare_to_prior_year(
        create_small_dataframe(spark, rows, FCT_METRICS.columns)
    )
    assert_rows_equal(
        actual_df.select("date_day", "active_ratio"),
        [(jan(1), None), (jan(365), 1.5), (jan(372), None)],
    )


def test_account_type_reports_zeros_when_its_only_account_has_null_start(
    spark, tmp_path
):
    sources = make_valid_sources()
    sources[CREATED].append(("a5", "u4", "undated", None, jan(1)))
    source_dir = write_sources(tmp_path, sources)
    actual_df = queries.active_rate_by_account_type(spark, source_dir)
    assert_matches_sql(actual_df, sql.METRICS_BY_TYPE, source_dir)

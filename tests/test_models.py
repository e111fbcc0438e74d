"""Tests for the core models against hand-computed results and reference SQL."""

import random
from datetime import UTC, date, datetime, timedelta

import pytest

from tenuremart.models import queries, sql
from tenuremart.models.accounts import dim_account, build_dimension_from_logs
from tenuremart.models.activity import build_user_activity_daily
from tenuremart.models.calendar import dim_date
from tenuremart.models.coverage import (
    build_coverage_from_dimension,
    build_coverage_from_logs,
)
from tenuremart.models.history import build_history_from_logs
from tenuremart.models.metrics import build_metrics_from_logs
from tenuremart.models.open_users import build_open_users_daily
from tenuremart.models.relations import DIM_DATE, RELATIONS
from tenuremart.models.staging import stage_created
from tenuremart.sources.logs import (
    ALL_LOGS,
    CLOSED,
    CREATED,
    REOPENED,
    TRANSACTIONS,
    AccountLogs,
)
from tests.bank import make_anomalous_sources, jan, with_load_date, make_valid_sources
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    collect_rows,
)


@parametrize_queries(
    {
        queries.stage_accounts_created: sql.STAGED_CREATIONS,
        queries.stage_accounts_closed: sql.STAGED_CLOSURES,
        queries.stage_accounts_reopened: sql.STAGED_REOPENINGS,
        queries.stage_account_transactions: sql.STAGED_TRANSACTIONS,
        queries.account_status_history: sql.STATUS_HISTORY,
        queries.expected_periods_view: sql.EXPECTED_PERIODS,
        queries.dim_account_build: sql.ACCOUNT_DIMENSION,
        queries.user_activity_daily: sql.USER_ACTIVITY,
        queries.open_users_daily: sql.OPEN_USERS,
        queries.user_metrics_daily: sql.USER_METRICS,
    }
)
def test_model_matches_reference_sql(spark, source_dir, query, statement):
    assert_matches_sql(query(spark, source_dir), statement, source_dir)


def test_staging_takes_user_and_type_from_one_row_with_nulls_last(logs_of):
    user_type_pairs = [(None, "a"), ("v", "b"), ("u", None), ("u", "z")]
    logs = logs_of(
        {
            CREATED: with_load_date(
                *[("a1", *pair, jan(1, 9)) for pair in user_type_pairs]
            )
        }
    )
    assert_rows_equal(stage_created(logs[CREATED]), [("a1", "u", "z", jan(1, 9))])


def test_dimension_builds_periods_from_valid_lifecycles(logs_of):
    dim_df = build_dimension_from_logs(logs_of(make_valid_sources()))
    assert_rows_equal(
        dim_df.select(
            "account_id_hashed", "account_type", "valid_from_at", "valid_to_at"
        ),
        [
            ("a1", "uk_retail", jan(1, 9), None),
            ("a2", "uk_retail_pot", jan(3, 10), jan(5, 18)),
            ("a3", "not_informed", jan(2, 8), jan(4, 12)),
            ("a3", "not_informed", jan(9, 7), None),
            ("a4", "uk_retail_joint", jan(2, 12), jan(6, 9)),
            ("a4", "uk_retail_joint", jan(6, 15), None),
        ],
    )
    account_row = dim_df.filter("account_id_hashed = 'a1'").first()
    assert account_row.account_sk == "4e26d4b2038a95a898752c42d072000a"


def test_dimension_preserves_lifecycle_anomalies(logs_of):
    t1, t2, t3 = jan(1, 0), jan(2, 0), jan(3, 0)
    assert_rows_equal(
        build_dimension_from_logs(logs_of(make_anomalous_sources())).select(
            "account_id_hashed", "valid_from_at", "valid_to_at"
        ),
        [
            *[("b1", t1, None), ("b1", t2, None)],
            ("b2", t1, None),
            ("b3", t1, None),
            *[("b4", t1, None), ("b4", t2, None)] * 2,
            ("b6", t2, None),
            ("b7", t1, t2),
            *[("b8", t1, t3), ("b8", t2, t3)],
        ],
    )


def test_dimension_from_history_matches_dimension_from_raw_logs(spark, dirty_dir):
    logs = AccountLogs.at(spark, dirty_dir)
    assert_rows_equal(
        dim_account(build_history_from_logs(logs)), build_dimension_from_logs(logs)
    )


@pytest.mark.parametrize("as_of", [jan(0), jan(8), jan(30)])
def test_coverage_days_match_dimension_periods(logs_of, as_of):
    rng = random.Random(0)

    def generate_events(count):
        return [
            (f"a{n % 200}", jan(rng.randint(1, 12), rng.randint(0, 2)))
            for n in range(count)
        ]

    created = [
        (account, f"holder of {account}", "t", created_at)
        for account, created_at in generate_events(180)
    ]
    source_rows = {
        CREATED: created,
        CLOSED: generate_events(800),
        REOPENED: generate_events(600),
    }
    logs = logs_of(
        {log: with_load_date(*log_rows) for log, log_rows in source_rows.items()}
    )
    periods_df = build_dimension_from_logs(logs).select(
        "user_id_hashed", "valid_from_date", "valid_to_date"
    )
    expected = {
        (jan(day), user)
        for user, valid_from, valid_to in collect_rows(periods_df)
        for day in range(31)
        if valid_from <= jan(day) <= (valid_to or as_of)
    }
    assert_rows_equal(
        build_open_users_daily(build_coverage_from_logs(logs), as_of), expected
    )
    assert_rows_equal(
        build_open_users_daily(
            build_coverage_from_dimension(build_dimension_from_logs(logs)), as_of
        ),
        expected,
    )


def test_activity_requires_positive_count_on_open_account(logs_of):
    logs = logs_of(make_valid_sources())
    assert_rows_equal(
        build_user_activity_daily(
            logs[TRANSACTIONS],
            build_coverage_from_dimension(build_dimension_from_logs(logs)),
        ),
        [(jan(3), "u1"), (jan(4), "u2"), (jan(6), "u3"), (jan(12), "u2")],
    )


def test_only_current_periods_are_capped_at_as_of_date(logs_of):
    created = [("a", "booked", "t", jan(9, 0)), ("b", "open", "t", jan(9, 0))]
    created.append(("c", "not yet", "t", jan(11, 0)))
    dim_df = build_dimension_from_logs(
        logs_of(
            {
                CREATED: with_load_date(*created),
                CLOSED: with_load_date(("a", jan(11, 0))),
            }
        )
    )
    assert_rows_equal(
        build_open_users_daily(
            build_coverage_from_dimension(dim_df), as_of=jan(10), since=jan(10)
        ),
        [(jan(10), "booked"), (jan(11), "booked"), (jan(10), "open")],
    )


def test_active_rate_can_exceed_one_for_valid_lifecycles(logs_of):
    daily_active = [0, 0, 0, 0, 0, 0, 1, 1, 0, 1, 0, 0, 0, 0, 0, 1]
    weekly_active = [0, 0, 0, 0, 0, 0, 1, 2, 2, 3, 3, 3, 3, 2, 1, 2]
    eligible = [0, 0, 0, 0, 1, 3, 3, 3, 2, 2, 2, 2, 3, 3, 3, 3]
    expected_counts = zip(
        range(-3, 13), daily_active, weekly_active, eligible, strict=True
    )
    assert_rows_equal(
        build_metrics_from_logs(logs_of(make_valid_sources()), jan(12)),
        [(jan(day), d, w, e, w / e if e else None) for day, d, w, e in expected_counts],
    )


@pytest.mark.parametrize(
    "active_on, first_day",
    [
        (None, None),
        (date(2016, 12, 30), date(2017, 1, 1)),
        (jan(14), jan(8)),
        (jan(17), None),
    ],
)
def test_fact_starts_six_days_before_activity_within_calendar_range(
    logs_of, active_on, first_day
):
    created = with_load_date(("a", "u", "t", datetime(2016, 1, 1, tzinfo=UTC)))
    logs = logs_of({CREATED: created, TRANSACTIONS: [(active_on, "a", 1, jan(1))]})
    assert_rows_equal(
        build_metrics_from_logs(logs, jan(10)).selectExpr("min(date_day)"),
        [(first_day,)],
    )


def test_date_dimension_matches_standard_library(spark):
    calendar_df = dim_date(spark)
    assert calendar_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in DIM_DATE.schema
    ]
    rows = calendar_df.collect()
    assert [row.date_day for row in rows] == [
        date(2017, 1, 1) + timedelta(n) for n in range(5113)
    ]
    for row in rows:
        day = row.date_day
        assert (row.iso_year, row.iso_week, row.iso_day_of_week) == day.isocalendar()
        assert (row.sunday_week, row.day_of_year) == (
            int(f"{day:%U}"),
            int(f"{day:%j}"),
        )
        assert (row.week_start.weekday(), row.sunday_week_start.weekday()) == (0, 6)
        assert (
            row.quarter_start
            <= row.month_start
            <= day
            <= row.month_end
            <= row.quarter_end
        )
        assert row.prior_year_weekday.weekday() == day.weekday()
    leap_day = next(row for row in rows if row.date_day == date(2024, 2, 29))
    assert (leap_day.day_name, leap_day.prior_year_date) == (
        "Thursday",
        date(2023, 2, 28),
    )


def test_results_do_not_depend_on_the_session_time_zone(spark, dirty_dir):
    auckland_spark = spark.newSession()
    auckland_spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    dim_df = build_dimension_from_logs(AccountLogs.at(auckland_spark, dirty_dir))
    assert_matches_sql(dim_df, sql.ACCOUNT_DIMENSION, dirty_dir)


def test_logs_can_be_read_from_a_catalog_database(spark, dirty_dir):
    spark.sql("CREATE DATABASE raw_logs")
    for log in ALL_LOGS:
        spark.catalog.createTable(f"raw_logs.{log.name}", log.path(dirty_dir))
    fact_df = build_metrics_from_logs(
        AccountLogs.in_database(spark, "raw_logs"), date(2024, 3, 31)
    )
    assert_matches_sql(fact_df, sql.USER_METRICS, dirty_dir)


def test_every_column_in_all_layers_has_a_comment(spark):
    for relation in RELATIONS.values():
        assert all(column.metadata.get("comment") for column in relation.stored_schema)

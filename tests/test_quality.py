"""Tests for data quality checks and diagnostics, using invalid input since empty results prove nothing."""

import random
from datetime import timedelta
from itertools import product

import pytest

from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.history import build_expected_periods, build_history_from_logs
from tenuremart.models.relations import FCT_METRICS
from tenuremart.quality import (
    diagnostics,
    generic,
    lifecycle,
    periods,
    queries,
    raw_logs,
    sql,
)
from tenuremart.quality.metrics import check_metric_bounds, compute_metric_drift
from tenuremart.quality.report import CHECKS
from tenuremart.session import create_small_dataframe
from tenuremart.sources.logs import CLOSED, CREATED, REOPENED, TRANSACTIONS
from tests.bank import make_anomalous_sources, jan, with_load_date
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    collect_rows,
)


@parametrize_queries(
    {
        queries.check_source_not_null: sql.MISSING_VALUES,
        queries.check_duplicate_keys: sql.DUPLICATE_KEYS,
        queries.check_unique_account_key: sql.REPEATED_ACCOUNT_KEYS,
        queries.check_accepted_values: sql.UNACCEPTED_TYPES,
        queries.check_relationships: sql.ORPHANS,
        queries.check_one_created_first: sql.INVALID_FIRST_EVENTS,
        queries.check_alternation: sql.EVENTS_OUT_OF_ORDER,
        queries.check_one_current: sql.MULTIPLE_CURRENT_ROWS,
        queries.check_no_overlap: sql.OVERLAPPING_PERIODS,
        queries.check_metric_bounds: sql.METRIC_VIOLATIONS,
        queries.check_accounts_covered: sql.UNCOVERED_ACCOUNTS,
        queries.check_period_counts: sql.PERIOD_COUNTS,
        queries.source_freshness: sql.SOURCE_FRESHNESS,
        queries.late_arrival_profile: sql.LATE_ARRIVALS,
        queries.load_volume_monitor: sql.LOAD_VOLUMES,
        queries.metric_restatements: sql.METRIC_RESTATEMENTS,
        queries.current_count_breakdown: sql.CURRENT_COUNT_BREAKDOWN,
        queries.account_type_frequencies: sql.TYPE_FREQUENCIES,
        queries.suspect_account_traces: sql.SUSPECT_TRACES,
        queries.dropped_transactions_audit: sql.DROPPED_TRANSACTIONS,
    }
)
def test_check_matches_reference_sql(spark, source_dir, query, statement):
    assert_matches_sql(query(spark, source_dir), statement, source_dir)


@parametrize_queries(
    {
        queries.check_period_counts: sql.PERIOD_COUNTS,
        queries.source_freshness: sql.SOURCE_FRESHNESS,
        queries.load_volume_monitor: sql.LOAD_VOLUMES,
    }
)
def test_summaries_match_reference_sql_on_empty_logs(
    spark, empty_dir, query, statement
):
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)


def test_generic_checks(spark):
    rows = [("a", 0), ("a", 2), (None, 1), (None, 1), ("b", None)]
    df = create_small_dataframe(spark, rows, "k string, v int")
    parent_df = create_small_dataframe(spark, [("b",), (None,)], "id string")
    assert_rows_equal(generic.check_not_null(df, "v"), [("b", None)])
    assert_rows_equal(generic.check_not_null(df, "k", where="v > 1"), [])
    assert_rows_equal(generic.check_between(df, "v", 0, 1), [("a", 2)])
    assert_rows_equal(generic.check_unique(df, "k"), [("a", 2)])
    assert_rows_equal(generic.check_no_duplicates(df, ["k", "v"]), [(None, 1, 2)])
    assert_rows_equal(
        generic.find_duplicate_variants(df, ["k"]), [("a", 2, 2), (None, 2, 1)]
    )
    assert_rows_equal(generic.check_accepted_values(df, "k", ["a"]), [("b", 1)])
    assert_rows_equal(generic.check_relationships(df, "k", parent_df, "id"), [("a", 2)])
    assert_rows_equal(generic.check_row_counts(df, parent_df), [(5, 2)])


def test_checks_detect_lifecycle_anomalies(logs_of):
    logs = logs_of(make_anomalous_sources())
    history_df = build_history_from_logs(logs)
    dim_df = build_dimension_from_logs(logs)
    violation = "first_event_not_created"
    assert_rows_equal(
        lifecycle.check_one_created_first(history_df),
        [("b4", "2"), ("b5", "0"), ("b5", violation), ("b6", violation)],
    )
    out_of_order_accounts = {
        row[0] for row in collect_rows(lifecycle.check_status_transitions(history_df))
    }
    assert out_of_order_accounts == {"b1", "b3", "b4", "b5", "b6", "b7", "b8"}
    assert_rows_equal(
        lifecycle.check_accounts_covered(history_df, dim_df), [("b5", 1, jan(2, 0))]
    )
    assert_rows_equal(periods.check_one_current(dim_df), [("b1", 2), ("b4", 4)])
    overlap_counts_df = (
        periods.check_no_overlap(dim_df).groupBy("account_id_hashed").count()
    )
    assert_rows_equal(overlap_counts_df, [("b1", 1), ("b4", 4), ("b8", 1)])
    assert collect_rows(diagnostics.summarize_current_counts(dim_df)) == [
        (0, 2),
        (2, 1),
        (4, 1),
    ]


def test_per_account_row_counts_detect_offsetting_errors(logs_of):
    logs = logs_of(make_anomalous_sources())
    dim_df = build_dimension_from_logs(logs)
    expected_df = build_expected_periods(build_history_from_logs(logs))
    assert_rows_equal(generic.check_row_counts(dim_df, expected_df), [])
    assert_rows_equal(
        generic.check_row_counts(dim_df, expected_df, ["account_id_hashed"]),
        [("b3", 1, 2), ("b4", 4, 2), ("b5", 0, 1)],
    )


@pytest.mark.parametrize("size", [4, 6, 150])
def test_overlap_check_matches_brute_force_on_corrupt_dimension(spark, size):
    # Synthetic rows that no build would produce: nested and inverted periods, duplicates and null keys.
    rng = random.Random(size)
    timestamps = [None, *[jan(1, 0) + timedelta(minutes=40 * n) for n in range(9)]]
    keys = [None, *[f"{n * 37:04x}" for n in range(30)]]
    accounts = ["a", "a", "a", "b", None]
    rows = [
        (rng.choice(keys), rng.choice(accounts), *rng.choices(timestamps, k=2))
        for _ in range(size)
    ]
    rows += rows[:2]

    def starts_before_end(x, y):
        return y[3] is None or x[2] < y[3]

    expected = [row for row in rows if row[2] and row[3] and row[2] >= row[3]]
    for x, y in product([row for row in rows if all(row[:3])], repeat=2):
        if (
            x[1] == y[1]
            and x[0] < y[0]
            and starts_before_end(x, y)
            and starts_before_end(y, x)
        ):
            expected.append(x)
    schema = "{} string, {} string, {} timestamp, {} timestamp".format(
        *periods.PERIOD_COLUMNS
    )
    assert_rows_equal(
        periods.check_no_overlap(create_small_dataframe(spark, rows, schema)), expected
    )


def test_metric_bounds_and_drift(spark):
    rows = [(jan(1), 0, 1, 0, None), (jan(2), 0, 1, 2, None), (jan(3), 0, 2, 2, 1.0)]
    fact_df = create_small_dataframe(spark, rows, FCT_METRICS.columns)
    assert_rows_equal(
        check_metric_bounds(fact_df).select("date_day", "violation"),
        [(jan(1), "active_exceeds_open"), (jan(2), "rate_missing")],
    )
    drift_df = compute_metric_drift(fact_df.filter(fact_df.date_day < jan(3)), fact_df)
    assert_rows_equal(
        drift_df.drop("metric"),
        [(jan(3), None, 0), (jan(3), None, 2), (jan(3), None, 2)],
    )


def test_future_timestamp_does_not_mask_stale_source(logs_of):
    now = jan(10, 0)
    closed_rows = with_load_date(
        ("a", jan(1, 0)), ("a", now + timedelta(microseconds=1))
    )
    logs = logs_of({CLOSED: closed_rows, REOPENED: with_load_date(("a", jan(9, 12)))})
    stale_df = raw_logs.check_freshness(
        logs, now.replace(tzinfo=None), timedelta(days=1)
    )
    assert_rows_equal(
        stale_df.select("source_table", "age_seconds", "future_rows"),
        [(CREATED.name, None, 0), (CLOSED.name, -1, 1), (TRANSACTIONS.name, None, 0)],
    )


def test_account_traces_are_in_chronological_order(logs_of):
    logs = logs_of(make_anomalous_sources())
    events = diagnostics.trace_account_events(
        build_history_from_logs(logs), "b8"
    ).collect()
    assert [event.account_status for event in events] == [
        "created",
        "reopened",
        "closed",
    ]
    account_periods = diagnostics.trace_account_periods(
        build_dimension_from_logs(logs), "b8"
    ).collect()
    assert [period.valid_from_date for period in account_periods] == [jan(1), jan(2)]


def test_report_declares_38_unique_checks():
    assert len({(check.relation, check.name) for check in CHECKS}) == len(CHECKS) == 38

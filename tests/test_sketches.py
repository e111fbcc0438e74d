"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import bisect
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenuremart.models import sql
from tenuremart.sketches import distinct_users, membership, queries, volumes
from tenuremart.sketches.sql import UNKNOWN_ACCOUNTS
from tenuremart.sources.logs import ALL_LOGS, CREATED, TRANSACTIONS
from tests.bank import jan
from tests.compare import assert_rows_equal, collect_rows, run_sql


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(0.05 * scale, 2) and (
        scale > 0 or estimate == 0
    )


def make_active_users_df(spark, start_id, end_id, month, days_bitmask):
    return spark.range(start_id, end_id).select(
        F.col("id").cast("string").alias("user_id_hashed"),
        F.lit(month).alias("month"),
        F.lit(days_bitmask).cast("long").alias("days"),
    )


def test_rolling_active_users_are_within_error_bounds(spark, source_dir):
    activity = collect_rows(run_sql(sql.USER_ACTIVITY, source_dir))
    days = run_sql(sql.USER_METRICS, source_dir)["date_day"].to_pylist()
    actual = collect_rows(queries.approx_rolling_active_users(spark, source_dir))
    assert sorted(row[:2] for row in actual) == sorted(product(days, (1, 7, 28, 90)))
    for day, window_days, estimate in actual:
        exact = len(
            {user for date, user in activity if 0 <= (day - date).days < window_days}
        )
        assert is_close(estimate, exact, exact)


def test_month_overlaps_are_within_error_bounds(spark, source_dir):
    users_by_month = defaultdict(set)
    for day, user in collect_rows(run_sql(sql.USER_ACTIVITY, source_dir)):
        users_by_month[day.replace(day=1)].add(user)
    actual = collect_rows(queries.approx_month_overlap(spark, source_dir))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(users_by_month), 2)
    )
    for a, b, union_size, intersection_size in actual:
        exact = len(users_by_month[a] | users_by_month[b])
        assert is_close(union_size, exact, exact) and is_close(
            intersection_size, len(users_by_month[a] & users_by_month[b]), exact
        )


def test_late_and_duplicate_users_merge_into_saturated_sketches(spark, warehouse):
    batches = [
        make_active_users_df(spark, 0, 150_000, jan(1), 1 << 30),
        make_active_users_df(spark, 100_000, 200_000, jan(1), 1 << 30).union(
            make_active_users_df(spark, 150_000, 300_000, jan(32), 1)
        ),
    ]
    for batch_df in batches:
        daily_table = distinct_users.add_to_daily_sketches(batch_df, warehouse)
        monthly_table = distinct_users.add_to_monthly_sketches(batch_df, warehouse)
    assert daily_table.read().agg(F.max(F.length("users"))).first()[0] < 17_000

    estimates_df = distinct_users.estimate_trailing_active_users(
        daily_table.read(), [2], jan(34)
    )
    exact_counts = {jan(31): 200_000, jan(32): 300_000, jan(33): 150_000}
    for day, _, estimate in collect_rows(estimates_df):
        assert is_close(estimate, exact_counts.get(day, 0), exact_counts.get(day, 0))
    [(_, _, union_size, intersection_size)] = collect_rows(
        distinct_users.estimate_month_overlaps(monthly_table.read())
    )
    assert is_close(union_size, 300_000, 300_000) and is_close(
        intersection_size, 50_000, 300_000
    )


def test_usage_quantiles_are_within_rank_error_bounds(spark, source_dir):
    usage_by_month = defaultdict(Counter)
    for day, account, count in collect_rows(
        run_sql(sql.STAGED_TRANSACTIONS, source_dir)
    ):
        if None not in (day, account, count) and count > 0:
            usage_by_month[day.replace(day=1)][account] += count
    actual = collect_rows(queries.approx_usage_quantiles(spark, source_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (m, len(u)) for m, u in usage_by_month.items()
    )
    for month, num_accounts, *quantiles in actual:
        sorted_usage = sorted(usage_by_month[month].values())
        rank_tolerance = 0.005 * num_accounts + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = sorted_usage.index(value) + 1
            max_rank = bisect.bisect_right(sorted_usage, value)
            assert (
                min_rank - rank_tolerance
                <= probability * num_accounts
                <= max_rank + rank_tolerance
            )


def test_usage_beyond_double_precision_is_reported_exactly(logs_of):
    rows = [
        (jan(1), "a", 2**53 + 1, jan(1)),
        *[(jan(d), "a", 2**62, jan(d)) for d in (40, 41)],
    ]
    quantiles_df = volumes.estimate_monthly_usage_quantiles(
        logs_of({TRANSACTIONS: rows})[TRANSACTIONS]
    )
    assert_rows_equal(
        quantiles_df, [(jan(1), 1, *[2**53 + 1] * 3), (jan(32), 1, None, None, None)]
    )


def test_empty_logs_have_no_heavy_hitters(spark, empty_dir):
    assert_rows_equal(queries.approx_heavy_keys(spark, empty_dir), [])


def test_heavy_hitters_are_within_error_bounds(spark, source_dir):
    actual = collect_rows(queries.approx_heavy_keys(spark, source_dir))
    for log in ALL_LOGS:
        key_column = "user_id_hashed" if log is CREATED else "account_id_hashed"
        exact_counts = Counter(
            run_sql(f"FROM {log.name}", source_dir)[key_column].drop_null().to_pylist()
        )
        total = exact_counts.total()
        reported = {
            key: (estimate, reported_total)
            for name, key, estimate, reported_total in actual
            if name == log.name
        }
        assert {key for key in exact_counts if exact_counts[key] > 0.01 * total} <= set(
            reported
        )
        for key, (estimate, reported_total) in reported.items():
            assert (
                reported_total == total
                and abs(estimate - exact_counts[key])
                <= 0.005 * total
                <= exact_counts[key]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 11, "heavy").when(bucket < 15, "light").otherwise(F.hex("id"))
    )
    df = spark.range(400_000).select(value.alias("value"))
    [(key, estimate, total)] = collect_rows(volumes.find_heavy_hitters(df, "value"))
    assert (key, total) == ("heavy", 400_000) and abs(estimate - 4400) <= 400


def test_unknown_account_screen_is_within_error_bounds(spark, source_dir):
    exact = run_sql(UNKNOWN_ACCOUNTS, source_dir)
    actual = collect_rows(queries.approx_unknown_account_screen(spark, source_dir))
    assert (
        actual
        and set(actual) <= set(collect_rows(exact))
        and len(actual) >= len(exact) - 2
    )


@pytest.mark.parametrize("limit", [0, membership.MAX_BROADCAST_WORDS])
def test_bloom_filter_is_compact_and_accurate_with_or_without_broadcast(
    spark, warehouse, limit
):
    def make_accounts_df(count):
        account_id = F.md5(F.col("id").cast("string")).alias("account_id_hashed")
        return spark.range(count).select(account_id, F.lit(jan(1)).alias("load_date"))

    filter_table = membership.write_known_accounts_filter(
        make_accounts_df(50_000), warehouse
    )
    assert (
        sum(file.stat().st_size for file in Path(filter_table.path).glob("*.parquet"))
        < 50_000 * 6
    )
    unknown_df = membership.find_unknown_accounts(
        make_accounts_df(70_000), filter_table.read(), limit
    )
    assert 19_900 <= unknown_df.count() <= 20_000
    assert_rows_equal(
        unknown_df.join(make_accounts_df(50_000), "account_id_hashed"), []
    )

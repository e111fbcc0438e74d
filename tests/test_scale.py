"""Tests for query plan properties that matter on large and skewed input."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tenuremart.analytics import queries as analytics
from tenuremart.analytics.engagement import compute_calendar_rollup
from tenuremart.defaults import AS_OF
from tenuremart.models.accounts import (
    build_active_periods,
    build_compact_dimension,
    build_dimension_from_logs,
)
from tenuremart.models.activity import build_activity_from_logs
from tenuremart.models.coverage import build_coverage_from_logs
from tenuremart.models.lookups import join_accounts_as_of
from tenuremart.models.metrics import build_metrics_from_logs
from tenuremart.models.relations import STG_TRANSACTIONS
from tenuremart.models.sql import ACCOUNT_DIMENSION
from tenuremart.operators.rows import join_skewed
from tenuremart.quality import queries as quality
from tenuremart.quality.periods import (
    check_no_overlap,
    check_one_current,
    overlap_findings,
)
from tenuremart.session import configure, materialize
from tenuremart.sources.logs import (
    CLOSED,
    CREATED,
    LOOKUPS,
    REOPENED,
    TRANSACTIONS,
    AccountLogs,
)
from tenuremart.sources.tables import Warehouse
from tests.bank import jan, with_load_date
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.files import list_data_files


@pytest.fixture
def strained(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds to simulate large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return configure(session)


def test_fact_scans_transactions_once_with_predicate_pushdown(strained, sample_dir):
    fact_df = build_metrics_from_logs(AccountLogs.at(strained, sample_dir), AS_OF)
    fact_df.collect()
    final_plan = get_physical_plan(fact_df).split("== Initial Plan ==")[0]
    [scan] = re.findall(r"FileScan.*account_transactions.*", final_plan)
    assert "GreaterThan(transactions_num,0)" in scan and "load_date" not in scan


@pytest.mark.parametrize(
    "query",
    [
        analytics.accounts_as_of,
        analytics.rolling_active_windows,
        analytics.active_rate_by_account_type,
        analytics.growth_accounting_weekly,
        quality.check_metric_bounds,
        quality.check_no_overlap,
        quality.dropped_transactions_audit,
        quality.metric_restatements,
    ],
)
def test_range_queries_avoid_nested_loop_joins_and_python_udfs(
    strained, sample_dir, query
):
    plan = get_physical_plan(query(strained, sample_dir))
    assert not re.search("NestedLoop|Cartesian|Python|InPandas", plan)


def count_rows_per_task(df):
    task_counts_df = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    return [row["count"] for row in task_counts_df.collect()]


def make_skewed_account(creations, reopenings=0):
    """Build source rows for one account with many same-day creation events, then close/reopen cycles."""
    timestamps = [jan(1, 0) + timedelta(microseconds=n) for n in range(creations)]
    return {
        CREATED: with_load_date(*[("hot", "u", "t", ts) for ts in timestamps]),
        CLOSED: with_load_date(
            *[("hot", jan(1 + 3 * n, 9)) for n in range(reopenings)]
        ),
        REOPENED: with_load_date(
            *[("hot", jan(4 + 3 * n, 0)) for n in range(reopenings)]
        ),
        TRANSACTIONS: with_load_date(*[(jan(day), "hot", 1) for day in range(1, 301)]),
    }


@pytest.mark.parametrize(
    "micros_apart", [30_000_000, 10_000, 1], ids=["weeks", "hour", "second"]
)
def test_skewed_account_event_pairing_is_distributed_across_tasks(
    strained, micros_apart
):
    events_df = strained.range(200_000).select(
        F.lit("hot").alias("account_id_hashed"),
        F.timestamp_micros(F.col("id") * micros_apart).alias("event_ts"),
        F.when(F.col("id") % 2 == 0, "reopened")
        .otherwise("closed")
        .alias("account_status"),
    )
    duration_micros = F.unix_micros("valid_to_at") - F.unix_micros("valid_from_at")
    rows_per_task = count_rows_per_task(
        build_active_periods(events_df).where(duration_micros == micros_apart)
    )
    assert sum(rows_per_task) == 100_000 and max(rows_per_task) < 25_000


def test_duplicate_creations_do_not_fan_out_coverage_or_activity(logs_of):
    logs = logs_of(make_skewed_account(creations=5_000, reopenings=99))
    assert build_coverage_from_logs(logs).rows().count() == 100
    assert build_activity_from_logs(logs).count() == 10


def test_skewed_account_dimension_build_is_distributed_across_tasks(logs_of):
    rows_per_task = count_rows_per_task(
        build_dimension_from_logs(logs_of(make_skewed_account(creations=3_000)))
    )
    assert (
        sum(rows_per_task) == 3_000**2 and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_skewed_account_overlap_check_is_distributed_across_tasks(logs_of):
    rows_per_task = count_rows_per_task(
        check_no_overlap(
            build_compact_dimension(logs_of(make_skewed_account(creations=50)))
        )
    )
    assert (
        sum(rows_per_task) == 50**2 * (50 * 49 // 2)
        and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_account_created_by_many_users_does_not_fan_out(logs_of):
    # The full dimension for these logs would have 2.5 billion rows.
    created_rows = [
        ("hot", f"u{n}", "t", jan(1, 0) + timedelta(microseconds=n))
        for n in range(50_000)
    ]
    logs = logs_of(
        {
            CREATED: with_load_date(*created_rows),
            TRANSACTIONS: with_load_date((jan(2), "hot", 1)),
        }
    )
    assert max(collect_rows(build_metrics_from_logs(logs, jan(2)))) == (
        jan(2),
        50_000,
        50_000,
        50_000,
        1.0,
    )
    assert collect_rows(check_one_current(build_compact_dimension(logs))) == [
        ("hot", 50_000**2)
    ]


def test_counts_five_billion_overlaps_without_materializing_pairs(strained):
    dim_df = strained.range(100_000).select(
        F.md5(F.col("id").cast("string")).alias("account_sk"),
        F.lit("hot").alias("account_id_hashed"),
        F.timestamp_seconds(F.col("id") * 60).alias("valid_from_at"),
        F.lit(None).cast("timestamp").alias("valid_to_at"),
    )
    assert (
        overlap_findings(dim_df).agg(F.sum("findings")).first()[0]
        == 100_000 * 99_999 // 2
    )


def test_skewed_key_is_split_when_joined_to_its_aggregate(strained):
    join_key = F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id"))
    df = strained.range(200_000, numPartitions=8).withColumn("key", join_key)
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"], "inner")
    summary_df = joined_df.agg(F.count("*"), F.max(F.col("id") + F.col("count")))
    assert summary_df.collect()[0][0] == 200_000
    assert "skew=true" in get_physical_plan(summary_df)


def test_dimension_is_unchanged_when_logs_are_prepartitioned_by_account(
    strained, dirty_dir
):
    logs = AccountLogs.at(strained, dirty_dir)
    accounts_df = materialize(
        logs[CREATED].select("account_id_hashed").distinct(), "accounts"
    )
    partitioned_logs = AccountLogs(
        lambda log: logs[log].join(accounts_df, "account_id_hashed", "left_semi")
    )
    assert_matches_sql(
        build_dimension_from_logs(partitioned_logs), ACCOUNT_DIMENSION, dirty_dir
    )


def test_write_splits_only_large_partitions_across_tasks(strained, tmp_path):
    df = strained.range(100_000, numPartitions=8).select(
        F.when(F.col("id") < 10, jan(1)).otherwise(jan(2)).alias("date"),
        F.md5(F.col("id").cast("string")).alias("account_id_hashed"),
        F.col("id").alias("transactions_num"),
    )
    files = list_data_files(
        Warehouse(strained, str(tmp_path))[STG_TRANSACTIONS].replace(df)
    )
    assert len(files["2024-01-01"]) == 1 and len(files["2024-01-02"]) >= 4


def test_as_of_join_does_not_rescan_dimension(spark, sample_dir):
    dim_df = materialize(
        build_dimension_from_logs(AccountLogs.at(spark, sample_dir)), "dimension"
    )
    joined_df = join_accounts_as_of(
        LOOKUPS.read(spark, sample_dir), dim_df, "lookup_ts"
    )
    assert not set(dim_df.inputFiles()) & set(joined_df.inputFiles())


def test_calendar_rollup_does_not_group_by_user(strained, sample_dir):
    logs = AccountLogs.at(strained, sample_dir)
    plan = get_physical_plan(
        compute_calendar_rollup(
            logs[TRANSACTIONS], build_coverage_from_logs(logs), AS_OF
        )
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", plan)
    assert grouping_keys and not any("user_id_hashed" in keys for keys in grouping_keys)


def test_skewed_join_reshuffles_aggregate_only_once(strained):
    df = strained.range(6).select(F.nullif(F.col("id") % 3, F.lit(0)).alias("key"))
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"], "left")
    assert get_physical_plan(joined_df).count("Exchange") == 3
    assert_rows_equal(joined_df, [(None, None), (1, 2), (2, 2)] * 2)


def test_events_are_deduplicated_and_paired_in_one_shuffle(strained):
    events_df = strained.range(12).select(
        F.lit("a").alias("account_id_hashed"),
        F.timestamp_seconds(F.col("id") % 3).alias("event_ts"),
        F.when(F.col("id") % 3 == 1, "closed")
        .otherwise("reopened")
        .alias("account_status"),
    )
    periods_df = build_active_periods(events_df)
    assert get_physical_plan(periods_df).count("Exchange") == 1
    bounds_df = periods_df.select(
        F.unix_seconds("valid_from_at"), F.unix_seconds("valid_to_at")
    )
    assert_rows_equal(bounds_df, [(0, 1), (2, None)])

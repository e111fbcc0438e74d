"""Daily tables (one row per day and key) are shuffled at monthly grain, never at daily grain."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, DATE_DAY, USER_ID
from tenuremart.feed.ingest import RAW_LOG_TABLES, copy_logs
from tenuremart.models import relations
from tenuremart.models.metrics import build_metrics_from_daily_rows
from tenuremart.models.staging import stage_transactions
from tenuremart.operators import day_sets
from tenuremart.operators.rows import find_differing_rows
from tenuremart.quality.periods import overlap_findings
from tenuremart.quality.report import select_checks
from tenuremart.sources.logs import CREATED, TRANSACTIONS
from tenuremart.sources.tables import Table, Warehouse
from tenuremart.streaming.transactions import create_staged_counts_job
from tests.bank import jan, with_load_date
from tests.compare import assert_rows_equal, get_physical_plan

USERS, DAYS = 2_000, 40


@pytest.fixture
def open_users(spark):
    """Return one row per synthetic user per day, starting on 1 January."""
    df = spark.range(USERS * DAYS).select(
        F.date_add(F.lit(jan(1)), (F.col("id") % DAYS).cast("int")).alias(DATE_DAY),
        F.md5(F.floor(F.col("id") / DAYS).cast("string")).alias(USER_ID),
    )
    return relations.written_on(df, jan(DAYS))


@pytest.fixture
def largest_shuffle(capsys):
    """Return a function that executes a DataFrame and returns its largest shuffle's row count."""

    def get_max_shuffle_rows(df):
        df.collect()
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return max(map(float, row_counts))

    return get_max_shuffle_rows


def create_warehouses(base_dir, *open_users_dfs):
    for i, df in enumerate(open_users_dfs):
        warehouse = Warehouse(df.sparkSession, f"{base_dir}/{i}")
        for relation in relations.RELATIONS.values():
            warehouse[relation].create()
        warehouse[relations.INT_OPEN_USERS].replace(df)
        yield warehouse


def capture_write_plans(warehouse):
    """Return a warehouse with the same root and a dict of its latest write plan per relation."""
    plans = {}

    def record_plan(relation, df):
        plans[relation] = get_physical_plan(df)
        return df

    return Warehouse(warehouse.spark, warehouse.root, record_plan), plans


def test_presorted_days_are_stored_compactly_without_extra_sort(open_users, warehouse):
    warehouse, plans = capture_write_plans(warehouse)
    keys = [USER_ID, "written_on"]
    df = day_sets.to_days(
        day_sets.from_days(open_users, keys, DATE_DAY), keys, DATE_DAY, arranged=True
    )
    table = warehouse[relations.INT_OPEN_USERS].replace(df, arranged=True)
    assert "Sort" not in plans[table.relation].split("Generate")[0]
    assert (
        sum(f.stat().st_size for f in Path(table.path).rglob("*.parquet"))
        < 20 * USERS * DAYS
    )
    assert_rows_equal(table.read(), open_users)
    user_ids = [row[USER_ID] for row in table.read_partitions([jan(9)]).collect()]
    assert user_ids == sorted(user_ids)


def test_transactions_are_staged_without_shuffling_daily_rows(
    open_users, largest_shuffle
):
    counts_df = open_users.select(DATE_DAY, USER_ID, F.dayofyear(DATE_DAY)).toDF(
        "date", ACCOUNT_ID, TRANSACTION_COUNT
    )
    staged_df = stage_transactions(counts_df)
    assert largest_shuffle(staged_df) < USERS * DAYS / 4
    assert_rows_equal(staged_df, counts_df)


def test_staging_by_month_keeps_nulls_and_negative_counts(spark):
    expected = [
        (None, "a", 2),
        (None, None, None),
        (jan(31), None, -1),
        (jan(1), "a", None),
    ]
    rows = [*expected, (None, "a", 1), (jan(31), None, -2), (jan(31), None, None)]
    counts_df = spark.createDataFrame(rows, relations.STG_TRANSACTIONS.columns)
    assert_rows_equal(stage_transactions(counts_df), expected)


def test_each_user_month_is_read_into_one_partition(open_users, warehouse):
    stored_df = warehouse[relations.INT_OPEN_USERS].replace(open_users).read()
    partition_ids_df = stored_df.select(
        USER_ID, F.month(DATE_DAY), F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() == 2 * USERS


@pytest.fixture
def logs(logs_of):
    created = with_load_date(("a", "u", "t", jan(1, 0)))
    transactions = with_load_date((jan(2), "a", 1))
    return logs_of({CREATED: created, TRANSACTIONS: transactions})


def test_only_months_with_duplicates_are_counted_by_day(
    spark, open_users, largest_shuffle
):
    duplicate_keys = [(jan(70), "a"), (jan(70), None), (None, "a")]
    rows = [*duplicate_keys, *duplicate_keys, (jan(71), "a"), (None, "b")]
    stored_df = open_users.select(DATE_DAY, USER_ID).union(
        spark.createDataFrame(rows, "day date, id string")
    )
    [check] = select_checks([relations.INT_OPEN_USERS.name], ["no_duplicates"])
    duplicates_df = check.failing_rows(lambda _: stored_df)
    assert largest_shuffle(duplicates_df) < USERS * DAYS / 4
    assert_rows_equal(duplicates_df, [(*key, 2) for key in duplicate_keys])


def test_row_diff_sorts_by_key_before_shuffle(open_users):
    diff_df = find_differing_rows(
        open_users, open_users.filter(F.col(DATE_DAY) != jan(5)), [USER_ID]
    )
    _, pre_shuffle_plan = get_physical_plan(diff_df).split("Exchange")
    assert (
        pre_shuffle_plan.count(f"Sort [{USER_ID}") == 2
        and "Aggregate" not in pre_shuffle_plan
    )
    assert_rows_equal(diff_df, open_users.filter(F.col(DATE_DAY) == jan(5)))


def test_streaming_count_merge_is_partitioned_by_account(logs, warehouse, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Table,
        "rewrite",
        lambda _, days, df, **kwargs: plans.append(get_physical_plan(df)),
    )
    create_staged_counts_job().absorb(warehouse, logs[TRANSACTIONS], 0)
    assert re.search(rf"Exchange hashpartitioning\({ACCOUNT_ID}#\d+, \d+\)", plans[0])


def test_logs_are_copied_without_shuffle_or_sort(logs_of, warehouse):
    rows = [
        (jan(2), "b", 1, jan(40)),
        (None, None, None, jan(2)),
        (jan(2), "b", 1, jan(40)),
    ]
    warehouse, plans = capture_write_plans(warehouse)
    copied_logs = copy_logs(logs_of({TRANSACTIONS: rows}), warehouse)
    assert not re.search("Exchange|Sort", plans[RAW_LOG_TABLES[TRANSACTIONS]])
    assert warehouse[RAW_LOG_TABLES[TRANSACTIONS]].partitions() == {jan(1), jan(32)}
    assert_rows_equal(copied_logs[TRANSACTIONS], rows)


def test_stored_activity_is_shuffled_by_user_only_once(spark, open_users):
    days_df = spark.createDataFrame(
        [(jan(day),) for day in (31, 37, 38)], f"{DATE_DAY} date"
    )
    activity_df = open_users.filter(F.col(DATE_DAY) <= jan(31)).withColumnRenamed(
        DATE_DAY, "date"
    )
    fact_df = build_metrics_from_daily_rows(days_df, activity_df, open_users)
    assert get_physical_plan(fact_df).count(f"Exchange hashpartitioning({USER_ID}") == 1
    expected = [
        (31, USERS, USERS, USERS, 1.0),
        (37, 0, USERS, USERS, 1.0),
        (38, 0, 0, USERS, 0.0),
    ]
    assert_rows_equal(fact_df, [(jan(day), *values) for day, *values in expected])


def test_overlap_check_skips_single_period_accounts(spark, largest_shuffle):
    dim_df = spark.range(USERS + 1).select(
        F.col("id").cast("string").alias("account_sk"),
        (F.col("id") % USERS).cast("string").alias(ACCOUNT_ID),
        F.timestamp_seconds("id").alias("valid_from_at"),
        F.when(F.col("id") == 7, F.timestamp_seconds(F.lit(0))).alias("valid_to_at"),
    )
    findings_df = overlap_findings(dim_df).select("account_sk", "findings")
    assert largest_shuffle(findings_df) < USERS / 4
    assert_rows_equal(findings_df, [("0", 1), ("7", 1)])


def test_stored_ids_compress_below_md5_digest_size(spark, warehouse):
    num_users = 50_000
    df = spark.range(num_users).select(
        F.lit(jan(1)).alias(DATE_DAY), F.md5(F.col("id").cast("string")).alias(USER_ID)
    )
    df = relations.written_on(df, jan(1)).coalesce(1).sortWithinPartitions(USER_ID)
    table = warehouse[relations.INT_OPEN_USERS].replace(df, arranged=True)
    assert (
        sum(f.stat().st_size for f in Path(table.path).rglob("*.parquet"))
        < 16 * num_users
    )

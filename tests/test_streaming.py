"""Tests that streaming jobs produce correct final results regardless of arrival order or crashes."""

import os
import random
import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenuremart.defaults import AS_OF
from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.relations import DIM_ACCOUNT
from tenuremart.sources.logs import (
    CLOSED,
    CREATED,
    FEED,
    REOPENED,
    TRANSACTIONS,
    AccountLogs,
)
from tenuremart.sources.tables import Table
from tenuremart.streaming import lifecycle, queries, routing, sql, transactions
from tenuremart.streaming.runner import replay
from tests.bank import jan, with_load_date, write_sources
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    parametrize_queries,
    run_sql,
)
from tests.files import (
    SimulatedCrash,
    list_data_files,
    get_rewritten_partitions,
    make_crash_hook,
)

pytestmark = pytest.mark.slow

JOBS = [
    (lifecycle.create_timeline_job(), sql.EVENT_TIMELINE),
    (lifecycle.create_account_periods_job(), sql.ACCOUNT_PERIODS),
    (lifecycle.open_user_counts_job(AS_OF), sql.OPEN_USER_COUNTS),
    (lifecycle.create_quick_reopens_job(), sql.QUICK_REOPENS),
    (transactions.create_staged_counts_job(), sql.REPORTED_COUNTS),
    (transactions.create_active_users_job(), sql.ACTIVE_USER_COUNTS),
    (transactions.build_activity_spells_job(), sql.ACTIVITY_SPELLS),
    (routing.create_feed_routing_job(), sql.ROUTE_COUNTS),
]


@parametrize_queries(
    {
        queries.stream_lifecycle_events: sql.EVENT_TIMELINE,
        queries.stream_account_periods: sql.ACCOUNT_PERIODS,
        queries.stream_open_user_counts: sql.OPEN_USER_COUNTS,
        queries.stream_quick_reopens: sql.QUICK_REOPENS,
        queries.stream_transactions_upsert: sql.REPORTED_COUNTS,
        queries.stream_active_users: sql.ACTIVE_USER_COUNTS,
        queries.stream_activity_spells: sql.ACTIVITY_SPELLS,
        queries.stream_feed_routing: sql.ROUTE_COUNTS,
    }
)
def test_replay_in_load_order_matches_reference_sql(
    spark, sample_dir, query, statement
):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


@pytest.mark.parametrize("job, statement", JOBS, ids=[job.name for job, _ in JOBS])
def test_out_of_order_data_and_batch_retry_do_not_change_results(
    spark, dirty_dir, warehouse, tmp_path, job, statement
):
    landing_dir = str(tmp_path / "landing")

    def land_batch(batch_index):
        for source in job.sources:
            arrow_table = pq.read_table(source.path(dirty_dir))
            shuffled_indices = random.Random(0).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            Path(source.path(landing_dir)).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::2]),
                f"{source.path(landing_dir)}/{batch_index}.parquet",
            )

    def process_batch_then_crash(*args):
        job.absorb(*args)
        raise SimulatedCrash("before the batch is committed")

    warehouse[DIM_ACCOUNT].replace(
        build_dimension_from_logs(AccountLogs.at(spark, dirty_dir))
    )
    land_batch(0)
    job.catch_up(landing_dir, warehouse)
    land_batch(1)
    with pytest.raises(StreamingQueryException, match="before the batch is committed"):
        replace(job, absorb=process_batch_then_crash).catch_up(landing_dir, warehouse)
    job.catch_up(landing_dir, warehouse)
    assert_matches_sql(job.result(warehouse), statement, dirty_dir)


@pytest.mark.parametrize("job, statement", JOBS, ids=[job.name for job, _ in JOBS])
def test_handles_min_and_max_dates(spark, warehouse, tmp_path, job, statement):
    first_day_ts = datetime(1, 1, 1)
    last_day_ts = datetime(9999, 12, 31)
    days = [date.min, jan(2), date(9999, 12, 1), date.max]
    # Synthetic JSON feed records.
    lines = [f'{{"date": "{day}", "account_id_hashed": "a"}}' for day in days]
    rows_by_source = {
        CREATED: [
            ("old", "u", "t", first_day_ts),
            ("a", "u", "t", jan(1, 0)),
            ("b", "v", "t", last_day_ts),
        ],
        CLOSED: [
            ("old", first_day_ts),
            ("old", first_day_ts.replace(day=3)),
            ("a", last_day_ts),
        ],
        REOPENED: [("old", first_day_ts), ("a", last_day_ts.replace(hour=23))],
        TRANSACTIONS: [(day, account, 1) for day in days for account in ("old", "a")],
        FEED: [
            (line_number, TRANSACTIONS.name, line)
            for line_number, line in enumerate(lines)
        ],
    }
    rows_with_load_date = {
        source: [(*row, jan(2)) for row in rows]
        for source, rows in rows_by_source.items()
    }
    source_dir = write_sources(tmp_path, rows_with_load_date)
    warehouse[DIM_ACCOUNT].replace(
        build_dimension_from_logs(AccountLogs.at(spark, source_dir))
    )
    # Compare in Arrow because Python dates cannot represent years after 9999.
    actual = replay(job, source_dir, warehouse, deliveries=1).toArrow()
    sort_keys = [(name, "ascending") for name in actual.column_names]
    assert (
        actual.sort_by(sort_keys).columns
        == run_sql(statement, source_dir).sort_by(sort_keys).columns
    )


@pytest.mark.parametrize(
    "job, state",
    [
        (
            lifecycle.create_account_periods_job(),
            [lifecycle.PERIOD_EVENTS, lifecycle.PERIODS],
        ),
        (
            lifecycle.open_user_counts_job(AS_OF),
            [lifecycle.HOLDER_EVENTS, lifecycle.USER_ACCOUNTS, lifecycle.USER_SPANS],
        ),
        (
            transactions.build_activity_spells_job(),
            [transactions.USAGE_DAYS, transactions.SPELLS],
        ),
        (
            transactions.create_active_users_job(),
            [
                transactions.OPEN_INTERVALS,
                transactions.HOLDERS,
                transactions.ACTIVE_DAYS,
            ],
        ),
    ],
    ids=["periods", "open_users", "spells", "active_users"],
)
def test_single_account_batch_scans_and_rewrites_few_state_partitions(
    logs_of, warehouse, monkeypatch, job, state
):
    created_rows = [(f"a{n}", f"u{n}", "t", jan(-4 * n, 0)) for n in range(200)]
    transaction_rows = [(jan(-4 * n), f"a{n}", 1) for n in range(200)]
    initial_logs = logs_of(
        {
            CREATED: with_load_date(*created_rows),
            TRANSACTIONS: with_load_date(*transaction_rows),
        }
    )
    warehouse[DIM_ACCOUNT].replace(build_dimension_from_logs(initial_logs))
    job.absorb(warehouse, job.prepare(initial_logs), 0)
    files_before = {
        relation: list_data_files(warehouse[relation]) for relation in state
    }
    scanned_paths, original_scan = set(), Table._scan

    def scan_spy(table, paths):
        scanned_paths.update(paths)
        return original_scan(table, paths)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    batch_logs = logs_of(
        {
            CLOSED: with_load_date(("a0", jan(3, 0))),
            TRANSACTIONS: with_load_date((jan(2), "a0", 1)),
        }
    )
    job.absorb(warehouse, job.prepare(batch_logs), 1)
    for relation, files in files_before.items():
        table = warehouse[relation]
        assert (
            len(files) > 24
            and len(get_rewritten_partitions(table, files)) <= 2
            and table.path not in scanned_paths
        )
        assert sum(path.startswith(f"{table.path}/") for path in scanned_paths) <= 2


def test_activity_spells_do_not_double_count_after_crash_between_writes(
    logs_of, warehouse
):
    job = transactions.build_activity_spells_job()
    first_batch, second_batch = (
        logs_of({TRANSACTIONS: with_load_date((jan(day), "a", 1))}) for day in (30, 33)
    )
    job.absorb(warehouse, job.prepare(first_batch), 0)
    with pytest.raises(SimulatedCrash):
        failing_warehouse = replace(
            warehouse, on_write=make_crash_hook(transactions.USAGE_DAYS)
        )
        job.absorb(failing_warehouse, job.prepare(second_batch), 1)
    job.absorb(warehouse, job.prepare(second_batch), 1)
    assert_rows_equal(job.result(warehouse), [("a", jan(30), jan(33), 2)])


def test_late_arriving_row_merges_two_activity_spells(warehouse, tmp_path):
    rows = [
        (jan(25), "a", 1, jan(25)),
        (jan(39), "a", 1, jan(50)),
        (jan(32), "a", 1, jan(80)),
    ]
    source_dir = write_sources(tmp_path, {TRANSACTIONS: rows})
    spells_df = replay(transactions.build_activity_spells_job(), source_dir, warehouse)
    assert_rows_equal(spells_df, [("a", jan(25), jan(39), 3)])


def test_late_arriving_holder_and_close_events_restate_open_user_counts(
    warehouse, tmp_path
):
    created_rows = [
        ("a", None, "t", jan(1, 0), jan(1)),
        ("a", "z", "t", jan(1, 0), jan(40)),
    ]
    source_dir = write_sources(
        tmp_path, {CREATED: created_rows, CLOSED: [("a", jan(2, 9), jan(80))]}
    )
    counts_df = replay(lifecycle.open_user_counts_job(AS_OF), source_dir, warehouse)
    assert_rows_equal(counts_df, [(jan(1), 1), (jan(2), 1)])


def test_ingests_file_with_old_modification_time(warehouse, tmp_path):
    job = transactions.create_staged_counts_job()
    landing_dir = str(tmp_path / "landing")
    Path(TRANSACTIONS.path(landing_dir)).mkdir(parents=True)
    for day, modified_at in ((2, jan(400, 0)), (1, jan(1, 0))):
        source_dir = write_sources(
            tmp_path, {TRANSACTIONS: with_load_date((jan(day), "a", 1))}
        )
        file = shutil.copy(
            TRANSACTIONS.path(source_dir), f"{TRANSACTIONS.path(landing_dir)}/{day}"
        )
        os.utime(file, (modified_at.timestamp(),) * 2)
        job.catch_up(landing_dir, warehouse)
    assert_rows_equal(job.result(warehouse), [(jan(1), "a", 1, 1), (jan(2), "a", 1, 1)])


def test_batch_writes_one_file_per_small_partition(dirty_dir, warehouse):
    replay(transactions.create_staged_counts_job(), dirty_dir, warehouse, deliveries=2)
    assert {
        len(files)
        for files in list_data_files(
            warehouse[transactions.TRANSACTION_COUNTS]
        ).values()
    } == {1}


def test_replay_of_empty_logs_produces_empty_table(spark, empty_dir):
    assert_rows_equal(queries.stream_account_periods(spark, empty_dir), [])

"""Tests for builds, refreshes, backfills, merges and publishing."""

from dataclasses import replace
from datetime import date

import pytest

from tenuremart.models.accounts import build_dimension_from_logs
from tenuremart.models.coverage import build_coverage_from_dimension
from tenuremart.models.relations import (
    DIM_ACCOUNT,
    DIM_DATE,
    FCT_METRICS,
    COLUMN_DESCRIPTIONS,
    INT_ACTIVITY,
    INT_HISTORY,
    INT_OPEN_USERS,
    RELATIONS,
    STG_TRANSACTIONS,
    written_on,
)
from tenuremart.models.staging import stage_transactions
from tenuremart.plans import merges, publishing, queries, snapshots, sql
from tenuremart.plans.refresh import refresh_open_users
from tenuremart.quality import report
from tenuremart.sources.logs import CLOSED, CREATED, TRANSACTIONS, AccountLogs
from tests.bank import (
    make_anomalous_sources,
    jan,
    with_load_date,
    make_valid_sources,
    write_sources,
)
from tests.compare import assert_matches_sql, assert_rows_equal, parametrize_queries
from tests.files import (
    SimulatedCrash,
    list_data_files,
    get_rewritten_partitions,
    make_crash_hook,
)

pytestmark = pytest.mark.slow


@pytest.fixture
def late_logs(logs_of):
    """Return logs for one account whose 12 January transaction arrives late, on 1 February."""
    transactions = [
        *with_load_date((jan(2), "a", 1), (jan(30), "a", 1)),
        (jan(12), "a", 1, jan(32)),
    ]
    created = with_load_date(("a", "u", "uk_retail", jan(1, 0)))
    return logs_of({CREATED: created, TRANSACTIONS: transactions})


def read_metrics_fact(warehouse):
    return warehouse[FCT_METRICS].read().drop("written_on")


@parametrize_queries(
    {
        queries.open_users_refresh: sql.UPSERTED_OPEN_USERS,
        queries.open_users_replace_window: sql.REPLACED_OPEN_USERS,
        queries.transactions_upsert: sql.MERGED_TRANSACTIONS,
        queries.dim_account_merge: sql.DIMENSION_CHANGES,
        queries.dim_account_quarantine: sql.ACCOUNT_AUDIT_RESULTS,
        queries.dim_account_repaired: sql.REPAIRED_DIMENSION,
        queries.account_snapshots: sql.ACCOUNT_SNAPSHOTS,
    }
)
def test_job_matches_reference_sql(spark, dirty_dir, query, statement):
    assert_matches_sql(query(spark, dirty_dir), statement, dirty_dir)


def test_published_marts_include_table_and_column_descriptions(spark, tmp_path):
    source_dir = write_sources(tmp_path, make_valid_sources())
    assert_rows_equal(
        queries.publish_documented_marts(spark, source_dir, jan(12)),
        [
            (
                mart.name,
                f.name,
                f.dataType.simpleString(),
                mart.description,
                COLUMN_DESCRIPTIONS[f.name],
                row_count,
            )
            for mart, row_count in ((DIM_ACCOUNT, 6), (FCT_METRICS, 16))
            for f in mart.schema
        ],
    )


@pytest.mark.parametrize(
    "replace_window, counts", [(False, [3, 3, 2]), (True, [2, 2, 2])]
)
def test_late_arriving_closure_leaves_stale_rows_unless_window_is_replaced(
    logs_of, warehouse, replace_window, counts
):
    source_rows = make_valid_sources()
    source_rows[CLOSED].append(("a1", jan(10, 12), jan(13)))
    logs = logs_of(source_rows)
    for day in (jan(12), jan(13), jan(13)):
        coverage = build_coverage_from_dimension(
            build_dimension_from_logs(logs.loaded_by(day))
        )
        refresh_open_users(coverage, warehouse, day, replace_window=replace_window)
    daily_counts_df = (
        warehouse[INT_OPEN_USERS].read_between(jan(11)).groupBy("date_day").count()
    )
    assert_rows_equal(
        daily_counts_df, zip([jan(11), jan(12), jan(13)], counts, strict=True)
    )


def test_transaction_merge_is_idempotent_and_rewrites_only_affected_partitions(
    late_logs, warehouse
):
    merges.merge_transactions(
        late_logs.loaded_by(jan(31))[TRANSACTIONS], warehouse, jan(31)
    )
    table = warehouse[merges.MERGED_TRANSACTIONS]
    files_before = list_data_files(table)
    for _ in range(2):
        merges.merge_transactions(
            late_logs.loaded_after(jan(31))[TRANSACTIONS], warehouse, jan(32)
        )
    assert get_rewritten_partitions(table, files_before) == ["2024-01-12"]
    assert_rows_equal(
        merges.get_merge_outcomes(warehouse, jan(32)).select("date", "outcome"),
        [(jan(2), "unchanged"), (jan(12), "inserted"), (jan(30), "unchanged")],
    )


def test_dimension_merge_retry_matches_full_rebuild_and_preserves_changes(
    spark, dirty_dir, warehouse
):
    logs = AccountLogs.at(spark, dirty_dir)
    table = warehouse[merges.MERGED_DIMENSION]
    previous_dim_df = build_dimension_from_logs(logs.loaded_by(jan(70)))
    table.replace(previous_dim_df)
    crashing_warehouse = replace(
        warehouse, on_write=make_crash_hook(merges.MERGED_DIMENSION)
    )
    with pytest.raises(SimulatedCrash):
        merges.merge_dimension(logs, crashing_warehouse, jan(70), jan(91))
    changes_df = merges.merge_dimension(logs, warehouse, jan(70), jan(91))
    assert_rows_equal(
        changes_df,
        merges.compute_dimension_changes(
            previous_dim_df, build_dimension_from_logs(logs)
        ),
    )
    assert_rows_equal(table.read(), build_dimension_from_logs(logs))

    files_before = list_data_files(table)
    merges.merge_dimension(logs, warehouse, jan(70), jan(91))
    assert get_rewritten_partitions(table, files_before) == []


def test_snapshot_merge_is_idempotent_and_rejects_out_of_order_snapshots(
    logs_of, warehouse
):
    logs = logs_of(make_valid_sources())
    for day in (jan(3), jan(5), jan(10), jan(10)):
        snapshots.merge_snapshot(
            snapshots.get_account_states(logs, day), warehouse, day
        )
    assert_rows_equal(
        warehouse[snapshots.ACCOUNT_SNAPSHOTS]
        .read()
        .filter("account_id_hashed = 'a3'"),
        [
            ("a3", jan(3), jan(5), "open", False),
            ("a3", jan(5), jan(10), "closed", False),
            ("a3", jan(10), None, "open", True),
        ],
    )
    with pytest.raises(ValueError, match="later than"):
        snapshots.merge_snapshot(
            snapshots.get_account_states(logs, jan(4)), warehouse, jan(4)
        )


def test_every_dimension_row_is_either_published_or_quarantined(
    spark, dirty_dir, warehouse
):
    logs = AccountLogs.at(spark, dirty_dir)
    publishing.publish_valid_accounts(logs, warehouse)
    quarantined_df = warehouse[publishing.QUARANTINED_PERIODS].read().drop("reason")
    assert_rows_equal(
        warehouse[publishing.VALID_DIMENSION].read().union(quarantined_df),
        build_dimension_from_logs(logs),
    )
    null_account_events_df = (
        warehouse[publishing.QUARANTINED_EVENTS]
        .read()
        .filter("account_id_hashed IS NULL")
    )
    assert_rows_equal(
        null_account_events_df.select("reason").distinct(), [("null_account",)]
    )


def test_failed_audit_preserves_previously_published_table(logs_of, warehouse):
    table = warehouse[DIM_ACCOUNT]
    checks = report.period_invariant_checks(DIM_ACCOUNT.name)
    valid_dim_df = build_dimension_from_logs(logs_of(make_valid_sources()))
    publishing.write_audit_publish(valid_dim_df, table, checks)
    with pytest.raises(publishing.AuditFailedError, match="no_overlap"):
        publishing.write_audit_publish(
            build_dimension_from_logs(logs_of(make_anomalous_sources())), table, checks
        )
    assert_rows_equal(table.read(), valid_dim_df)

"""End-to-end CLI tests, from argument parsing to stored tables and exit codes."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from tenuremart.cli import EXIT_CHECKS_FAILED, main
from tenuremart.models.relations import DIM_ACCOUNT, INT_ACTIVITY
from tenuremart.ready_made import summary
from tenuremart.session import materialize
from tenuremart.sources.logs import FEED, LOOKUPS, TRANSACTIONS
from tenuremart.sources.tables import Warehouse
from tenuremart.streaming.transactions import TRANSACTION_COUNTS
from tests.bank import jan, make_valid_sources, write_sources
from tests.compare import assert_rows_equal


@pytest.mark.slow
def test_build_check_backfill_and_trace(spark, tmp_path, capsys):
    root_args = ["--root", str(tmp_path / "out")]
    common_args = [
        "--source",
        write_sources(tmp_path, make_valid_sources()),
        *root_args,
        "--as-of",
        "2024-01-12",
    ]

    assert main(["build", *common_args, "--publish-as", "bank"]) == EXIT_CHECKS_FAILED
    stdout = capsys.readouterr().out
    assert (
        "between:seven_day_active_rate: 3" in stdout
        and "37 of 38 checks passed" in stdout
    )
    assert spark.table("bank_mrt.fct_user_metrics_daily").count() == 16

    assert main(["check", *common_args, "--only", "dim_account"]) == 0
    assert main(["backfill", *common_args, "--days", "2024-01-03", "2024-01-04"]) == 0
    assert main(["trace", *root_args, "a3"]) == 0
    assert "a3\t2024-01-09 07:00:00\treopened" in capsys.readouterr().out


@pytest.mark.slow
def test_corrupted_dimension_is_reported_diagnosed_and_repaired(
    spark, tmp_path, capsys
):
    source = write_sources(
        tmp_path, make_valid_sources() | {LOOKUPS: [(1, "a3", jan(3, 0))]}
    )
    root_args = ["--root", f"{tmp_path}/out"]
    baseline_dir = f"{tmp_path}/sound"
    common_args = ["--source", source, *root_args, "--as-of", "2024-01-12"]
    main(["build", *common_args, "--no-checks"])
    shutil.copytree(root_args[1], baseline_dir)
    # Simulate corruption by flagging a closed period as current.
    dim = Warehouse(spark, root_args[1])[DIM_ACCOUNT]
    corrupted_flag = F.expr("is_current OR account_id_hashed = 'a3'")
    dim.replace(
        materialize(dim.read().withColumn("is_current", corrupted_flag), "damaged")
    )

    check_args = ["check", *common_args, "--checks", "one_current", "--store-failures"]
    assert (
        main(check_args)
        == main(["failures", *root_args])
        == main(["diagnose", *root_args])
        == EXIT_CHECKS_FAILED
    )
    assert main(["compare", *root_args, baseline_dir]) == 0
    stdout = capsys.readouterr().out
    assert (
        "account_id_hashed\tcurrent_count\na3\t2\n" in stdout
        and "mart_fault: 1" in stdout
    )
    assert stdout.endswith("removed_rows\ndim_account\t2024-01-02\t2\t2\t1\t1\n")
    for lookup_option, expected_count in (
        ("--current", 4),
        ("--periods", 6),
        (f"--requests={source}", 1),
    ):
        main(
            [
                "lookup",
                *root_args,
                lookup_option,
                "--output",
                output := f"{tmp_path}/answer-{expected_count}",
            ]
        )
        assert spark.read.parquet(output).count() == expected_count

    main(["build", *common_args, "--no-checks", "--only", "dim_account"])
    assert main(check_args) == main(["failures", *root_args]) == 0


@pytest.mark.slow
def test_deliver_and_stream_commands_ingest_transactions(spark, tmp_path):
    # A single synthetic feed record.
    payload = '{"date": "2024-01-13", "account_id_hashed": "a1", "transactions_num": 1}'
    rows = make_valid_sources() | {FEED: [(1, TRANSACTIONS.name, payload, jan(13))]}
    source = write_sources(tmp_path, rows)
    root = f"{tmp_path}/out"
    landing = f"{tmp_path}/in"

    options = ["--root", root, "--as-of", "2024-01-13", "--no-checks"]
    assert main(["deliver", "--source", source, "--feed", source, *options]) == 0
    assert_rows_equal(
        Warehouse(spark, root)[INT_ACTIVITY].read_between(jan(13)), [(jan(13), "u1")]
    )

    TRANSACTIONS.read(spark, source).write.parquet(TRANSACTIONS.path(landing))
    assert main(["stream", "transactions", "--landing", landing, "--root", root]) == 0
    assert Warehouse(spark, root)[TRANSACTION_COUNTS].read().count() == 9


def test_freshness_fails_only_when_max_age_is_exceeded(spark, tmp_path):
    command = [
        "freshness",
        "--source",
        write_sources(tmp_path, make_valid_sources()),
        "--at=2024-01-13",
    ]
    assert main([*command, "--max-age-hours", "240"]) == 0
    assert main([*command, "--max-age-hours", "48"]) == EXIT_CHECKS_FAILED


def test_runs_predefined_query_with_custom_as_of_date(spark, tmp_path):
    source = write_sources(tmp_path, make_valid_sources())
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "user_open_spans",
            "--source",
            source,
            "--output",
            output,
            "--as-of=2024-01-03",
        ]
    )
    spans = spark.read.parquet(output).filter("user_id_hashed = 'u1'")
    assert_rows_equal(spans, [("u1", jan(1), jan(5), 5, None)])


def test_reports_missing_table_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["trace", "--root", str(tmp_path), "a1"])
    assert "has not been built" in capsys.readouterr().err

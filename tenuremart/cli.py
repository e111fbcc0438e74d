"""Command-line interface: run `python -m tenuremart <command>` or use `spark-submit`."""

import argparse
import logging
from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tenuremart.analytics import marts
from tenuremart.feed.ingest import load_deliveries
from tenuremart.models.relations import DIM_ACCOUNT, INT_HISTORY, RELATIONS
from tenuremart.plans.backfill import backfill, backfill_gaps
from tenuremart.plans.build import (
    LOGS,
    BuildOptions,
    BuildResult,
    build,
    check,
    publish,
)
from tenuremart.quality.diagnostics import trace_account_events, trace_account_periods
from tenuremart.quality.failures import findings_table
from tenuremart.quality.raw_logs import check_freshness, compute_source_freshness
from tenuremart.quality.report import CheckResult, select_checks
from tenuremart.quality.stores import compare_stores, diagnose
from tenuremart.ready_made import get_default_dates, discover_queries, summary
from tenuremart.session import create_session_builder
from tenuremart.sources.logs import FEED, LOOKUPS, AccountLogs
from tenuremart.sources.tables import Warehouse
from tenuremart.streaming import lifecycle, routing, transactions

EXIT_CHECKS_FAILED = 3

STREAM_JOBS = {
    "events": lambda _: lifecycle.create_timeline_job(),
    "periods": lambda _: lifecycle.create_account_periods_job(),
    "quick-reopens": lambda _: lifecycle.create_quick_reopens_job(),
    "open-users": lifecycle.open_user_counts_job,
    "transactions": lambda _: transactions.create_staged_counts_job(),
    "active-users": lambda _: transactions.create_active_users_job(),
    "spells": lambda _: transactions.build_activity_spells_job(),
    "feed": lambda _: routing.create_feed_routing_job(),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 3 if it completed but a data check failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenuremart").setLevel(logging.INFO)
    spark = create_session_builder(f"tenuremart {args.command}").getOrCreate()
    try:
        return args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the warehouse, or refresh it if it exists."""
    warehouse = Warehouse(spark, args.root)
    result = build(_load_logs(spark, args), warehouse, args.as_of, _options(args))
    return _finish_build(result, warehouse, args)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate feed lines, append them to the raw log tables and refresh the warehouse."""
    warehouse = Warehouse(spark, args.root)
    feed_df = FEED.read(spark, args.feed)
    result = load_deliveries(
        feed_df, _load_logs(spark, args), warehouse, args.as_of, _options(args)
    )
    return _finish_build(result, warehouse, args)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the declared data quality checks and save the report."""
    logs = _load_logs(spark, args)
    warehouse = Warehouse(spark, args.root)
    return _report_checks(
        check(logs, warehouse, args.as_of, args.only, args.checks, args.store_failures)
    )


def _show_failures(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the failing rows that `check --store-failures` has kept, and where all of them lie."""
    warehouse = Warehouse(spark, args.root)
    checks = select_checks(args.only, args.checks)
    stored = {
        rule: table
        for rule in checks
        if (table := findings_table(warehouse, rule)).exists()
    }
    if not stored:
        raise FileNotFoundError(
            "No findings are stored. Run check with --store-failures first."
        )
    failed = {
        rule: table for rule, table in stored.items() if not table.read().isEmpty()
    }
    for rule, table in failed.items():
        print(f"FAILED {rule.relation} {rule.name}: {table.path}")
        _print_rows(table.read().limit(args.rows))
    return EXIT_CHECKS_FAILED if failed else 0


def _diagnose(spark: SparkSession, args: argparse.Namespace) -> int:
    """Summarise the stored dimension, and fail if it does not reconcile with the stored history."""
    diagnosis = diagnose(Warehouse(spark, args.root))
    _print_rows(diagnosis.current_counts)
    _print_rows(diagnosis.account_types)
    verdicts_df = diagnosis.verdicts
    if args.output:
        verdicts_df.write.parquet(args.output)
        verdicts_df = spark.read.parquet(args.output)
    counts = dict(verdicts_df.groupBy("verdict").count().collect())
    for verdict, account_count in sorted(counts.items()):
        print(f"{verdict}: {account_count} accounts")
    return EXIT_CHECKS_FAILED if "mart_fault" in counts else 0


def _lookup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write current accounts, periods with calendar attributes, or point-in-time lookup results."""
    warehouse = Warehouse(spark, args.root)
    if args.requests:
        result_df = marts.lookup_accounts_as_of(
            warehouse, LOOKUPS.read(spark, args.requests)
        )
    else:
        result_df = (
            marts.current_accounts if args.current else marts.periods_with_calendar
        )(warehouse)
    result_df.write.parquet(args.output)
    return 0


def _compare(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the differences between two warehouses by table and day."""
    diff_df = compare_stores(
        Warehouse(spark, args.root), Warehouse(spark, args.other_root)
    )
    _print_rows(
        diff_df.filter("added_rows + removed_rows > 0").orderBy(
            "relation_name", "row_day"
        )
    )
    return 0


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill a range of frozen days or, by default, the days missing from the fact table."""
    logs = _load_logs(spark, args)
    warehouse = Warehouse(spark, args.root)
    if args.days:
        backfill(logs, warehouse, *args.days, args.as_of)
    for start, end in (
        [args.days] if args.days else backfill_gaps(logs, warehouse, args.as_of)
    ):
        print(f"Backfilled {start} to {end}")
    return 0


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show the freshness of each log, and fail if any exceeds the maximum age."""
    logs = _load_logs(spark, args)
    _print_rows(compute_source_freshness(logs, args.at))
    if args.max_age_hours is None:
        return 0
    stale_sources = check_freshness(
        logs, args.at, timedelta(hours=args.max_age_hours)
    ).collect()
    for row in stale_sources:
        print(f"STALE {row.source_table}")
    return EXIT_CHECKS_FAILED if stale_sources else 0


def _trace(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show one account's events and periods in chronological order."""
    warehouse = Warehouse(spark, args.root)
    _print_rows(trace_account_events(warehouse[INT_HISTORY].read(), args.account))
    _print_rows(trace_account_periods(warehouse[DIM_ACCOUNT].read(), args.account))
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on a landing directory."""
    if args.job == "open-users" and args.as_of is None:
        raise ValueError("The open-users job needs --as-of.")
    job = STREAM_JOBS[args.job](args.as_of)
    job.start(args.landing, Warehouse(spark, args.root), args.every).awaitTermination()
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a built-in query and write its result to a new Parquet directory."""
    query = discover_queries()[args.query]
    date_kwargs = {name: getattr(args, name) for name in get_default_dates(query)}
    query(spark, args.source, **date_kwargs).write.parquet(args.output)
    return 0


def _load_logs(spark: SparkSession, args: argparse.Namespace) -> AccountLogs:
    return (
        AccountLogs.at(spark, args.source)
        if args.source
        else AccountLogs.in_database(spark, args.database)
    )


def _options(args: argparse.Namespace) -> BuildOptions:
    return BuildOptions(
        only=args.only,
        full_refresh=args.full_refresh,
        check=not args.no_checks,
        check_days=args.check_days,
        skip_after_failure=args.skip_after_failure,
        replace_window=args.replace_window,
        merge_loads=args.merge_loads,
        activity_repair_days=args.activity_repair_days,
    )


def _finish_build(
    result: BuildResult, warehouse: Warehouse, args: argparse.Namespace
) -> int:
    print(f"Built {len(result.built)} relations, skipped {len(result.skipped)}")
    if args.publish_as and not result.skipped:
        publish(warehouse, args.publish_as)
    return _report_checks(result.outcomes) if result.outcomes else 0


def _report_checks(results: Collection[CheckResult]) -> int:
    failed = [result for result in results if not result.passed]
    for result in failed:
        print(f"FAILED {result.relation_name} {result.check_name}: {result.failures}")
    print(f"{len(results) - len(failed)} of {len(results)} checks passed")
    return EXIT_CHECKS_FAILED if failed else 0


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.select(
        *[df[name].cast("string") for name in df.columns]
    ).toLocalIterator():
        print(*["" if value is None else value for value in row], sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    source_opts, root_opts, as_of_opts, build_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source_group = source_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="the folder with the raw logs as Parquet"
    )
    source_group.add_argument(
        "--database", help="the catalog database with the raw logs"
    )
    root_opts.add_argument("--root", required=True, help="the warehouse's root folder")
    as_of_opts.add_argument(
        "--as-of", required=True, help="the reporting day", **date_kwargs
    )

    add = build_opts.add_argument
    add("--only", nargs="+", default=(), choices=RELATIONS, metavar="RELATION")
    add("--full-refresh", action="store_true", help="rebuild the incremental tables")
    add("--no-checks", action="store_true", help="do not run the data checks")
    add(
        "--check-days",
        type=int,
        metavar="DAYS",
        help="check only recent days of daily tables",
    )
    add(
        "--skip-after-failure",
        action="store_true",
        help="build nothing behind a failed check",
    )
    add(
        "--replace-window",
        action="store_true",
        help="remove stale open users in the window",
    )
    add(
        "--merge-loads",
        action="store_true",
        help="merge new loads instead of rebuilding",
    )
    add(
        "--activity-repair-days", type=int, metavar="DAYS", help="freeze older activity"
    )
    add(
        "--publish-as",
        metavar="NAMESPACE",
        help="register the relations in the catalog",
    )

    parser = argparse.ArgumentParser(
        prog="tenuremart", description="Account-lifecycle analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("build", _build, source_opts, root_opts, as_of_opts, build_opts)

    add = add_command(
        "deliver", _deliver, source_opts, root_opts, as_of_opts, build_opts
    )
    add("--feed", required=True, help="the folder with source_feed.parquet")

    selection_opts = argparse.ArgumentParser(add_help=False)
    add = selection_opts.add_argument
    add(
        "--only", nargs="+", default=(), choices=[*LOGS, *RELATIONS], metavar="RELATION"
    )
    add("--checks", nargs="+", default=(), metavar="CHECK", help="such as no_overlap")

    add = add_command(
        "check", _check, source_opts, root_opts, as_of_opts, selection_opts
    )
    add(
        "--store-failures",
        action="store_true",
        help="keep the failing rows of each check",
    )

    add = add_command("failures", _show_failures, root_opts, selection_opts)
    add("--rows", type=int, default=20, help="how many rows of each check to show")

    add = add_command("diagnose", _diagnose, root_opts)
    add("--output", help="where to write the verdict on each account")

    add = add_command("compare", _compare, root_opts)
    add("other_root")

    lookup_opts = argparse.ArgumentParser(add_help=False)
    add = lookup_opts.add_mutually_exclusive_group(required=True).add_argument
    add("--requests", help="the folder with account_lookups.parquet")
    add("--current", action="store_true", help="the accounts that are open now")
    add("--periods", action="store_true", help="all periods, with calendar attributes")
    add = add_command("lookup", _lookup, root_opts, lookup_opts)
    add("--output", required=True, help="where to write the result")

    add = add_command("backfill", _backfill, source_opts, root_opts, as_of_opts)
    add("--days", nargs=2, help="the first and the last day", **date_kwargs)

    add = add_command("freshness", _check_freshness, source_opts)
    add(
        "--at",
        required=True,
        type=datetime.fromisoformat,
        help="the check time, by default UTC",
    )
    add("--max-age-hours", type=float)

    add = add_command("trace", _trace, root_opts)
    add("account")

    add = add_command("stream", _stream, root_opts)
    add("job", choices=STREAM_JOBS)
    add(
        "--landing", required=True, help="the folder in which the sources' files arrive"
    )
    add("--every", help="keep running at this interval, such as '5 minutes'")
    add("--as-of", help="the last day that the open-users job counts", **date_kwargs)

    run_parser = subparsers.add_parser("run", help=_run.__doc__)
    run_parser.set_defaults(run=_run)
    query_parsers = run_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query in discover_queries().items():
        add = query_parsers.add_parser(
            name, help=summary(query), description=query.__doc__
        ).add_argument
        add(
            "--source", required=True, help="the folder with the raw sources as Parquet"
        )
        add("--output", required=True, help="where to write the result")
        for option, default in get_default_dates(query).items():
            add(
                f"--{option.replace('_', '-')}",
                default=default,
                help=f"default {default}",
                **date_kwargs,
            )
    return parser

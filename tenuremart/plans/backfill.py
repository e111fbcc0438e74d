"""Backfills for late-arriving data that falls outside the repair windows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY
from tenuremart.functions.dates import is_between
from tenuremart.models.activity import active_days, build_user_activity_daily
from tenuremart.models.coverage import Coverage, build_coverage_from_logs
from tenuremart.models.metrics import (
    LOOKBACK_DAYS,
    filter_metric_days,
    build_metrics_from_daily_rows,
)
from tenuremart.models.open_users import build_open_users_daily
from tenuremart.models.relations import (
    DIM_DATE,
    FCT_METRICS,
    INT_OPEN_USERS,
    written_on,
)
from tenuremart.operators import day_sets
from tenuremart.plans.refresh import find_missing_days
from tenuremart.session import materialized
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs
from tenuremart.sources.tables import Warehouse

LOOKBACK = timedelta(days=LOOKBACK_DAYS)


def backfill(
    logs: AccountLogs,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    as_of: date,
) -> None:
    """Recompute open users and metrics from `start_date` to `end_date` to match a full build.

    Partitions outside the range are not modified. Normally, only transactions within the range
    or within six days on either side of `start_date` are read.
    """
    if start_date > end_date:
        raise ValueError(
            f"The range ends on {end_date}, before its first day {start_date}."
        )
    open_users_table = warehouse[INT_OPEN_USERS].require()
    fact_table = warehouse[FCT_METRICS].require()
    transactions_df = logs[TRANSACTIONS]
    coverage = build_coverage_from_logs(logs)
    with materialized(coverage.holders) as holders_df, materialized(
        coverage.runs
    ) as runs_df:
        coverage = Coverage(holders_df, runs_df)
        open_users_df = build_open_users_daily(
            coverage, as_of, since=start_date, until=end_date, arranged=True
        )
        open_users_table.replace_between(
            written_on(open_users_df, as_of), start_date, end_date, arranged=True
        )

        early_activity_date = _find_early_activity_date(
            transactions_df, coverage, start_date, end_date
        )
        days_df = filter_metric_days(
            warehouse[DIM_DATE].read(), early_activity_date, as_of
        )
        window_transactions_df = transactions_df.filter(
            F.col("date").between(start_date - LOOKBACK, end_date)
        )
        metrics_df = build_metrics_from_daily_rows(
            days_df.filter(F.col(DATE_DAY).between(start_date, end_date)),
            build_user_activity_daily(window_transactions_df, coverage),
            open_users_table.read_between(start_date, end_date),
        )
        fact_table.replace_between(written_on(metrics_df, as_of), start_date, end_date)


def backfill_gaps(
    logs: AccountLogs, warehouse: Warehouse, as_of: date
) -> list[tuple[date, date]]:
    """Backfill the date ranges missing from the fact table after skipped runs, and return them."""
    missing_days = {
        row[DATE_DAY] for row in find_missing_days(warehouse, as_of).collect()
    }
    one_day = timedelta(days=1)
    gap_starts = sorted(
        day for day in missing_days if day - one_day not in missing_days
    )
    gap_ends = sorted(day for day in missing_days if day + one_day not in missing_days)
    gaps = list(zip(gap_starts, gap_ends, strict=True))
    for start_date, end_date in gaps:
        backfill(logs, warehouse, start_date, end_date, as_of)
    return gaps


def _find_early_activity_date(
    transactions_df: DataFrame, coverage: Coverage, start_date: date, end_date: date
) -> date | None:
    """Find an activity date early enough to determine which days belong in the fact table.

    Any activity within `LOOKBACK` of `start_date` is sufficient for the whole range. Earlier
    history is scanned only if there is none.
    """

    def find_first_activity(since: date | None, until: date) -> date | None:
        in_range_df = transactions_df.filter(is_between("date", since, until))
        return day_sets.find_first_day(active_days(in_range_df, coverage)).first()[0]

    return find_first_activity(
        start_date - LOOKBACK, start_date + LOOKBACK
    ) or find_first_activity(None, end_date + LOOKBACK)

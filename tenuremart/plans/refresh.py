"""Incremental refreshes of the activity, open users and fact tables.

Rows before the repair window are not reprocessed, so late-arriving data for those dates requires
a backfill.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY, USER_ID
from tenuremart.functions.dates import is_between
from tenuremart.models.activity import build_user_activity_daily
from tenuremart.models.coverage import Coverage
from tenuremart.models.metrics import (
    LOOKBACK_DAYS,
    filter_metric_days,
    build_metrics_from_daily_rows,
)
from tenuremart.models.open_users import build_open_spans, build_open_users_daily
from tenuremart.models.relations import (
    DIM_DATE,
    FCT_METRICS,
    INT_ACTIVITY,
    INT_OPEN_USERS,
    STG_TRANSACTIONS,
    written_on,
)
from tenuremart.operators import day_sets
from tenuremart.operators.rows import union_all
from tenuremart.session import cached
from tenuremart.sources.relation import Relation
from tenuremart.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)

OPEN_USERS_REPAIR_DAYS = 30
METRICS_REPAIR_DAYS = 14

MISSING_DAYS = Relation(
    "audit",
    "fct_missing_days",
    "The days that no run has written to the fact.",
    f"{DATE_DAY} date",
)


def refresh_activity(
    coverage: Coverage,
    warehouse: Warehouse,
    as_of: date,
    *,
    repair_days: int | None = None,
) -> None:
    """Rebuild activity from the staged counts, in full or from `repair_days` before the last run.

    The window is anchored to the last run's watermark, so skipped runs leave no gap.
    """
    table = warehouse[INT_ACTIVITY]
    staging_table = warehouse[STG_TRANSACTIONS]
    if repair_days is not None and (watermark := table.marks().get("as_of")):
        window_start = min(date.fromisoformat(watermark), as_of) - timedelta(
            days=repair_days
        )
        window_df = build_user_activity_daily(
            staging_table.read_between(window_start), coverage, arranged=True
        )
        table.replace_between(window_df, window_start, arranged=True)
    else:
        table.replace(
            build_user_activity_daily(staging_table.read(), coverage, arranged=True),
            arranged=True,
        )
    table.set_marks({"as_of": as_of.isoformat()})


def refresh_open_users(
    coverage: Coverage,
    warehouse: Warehouse,
    as_of: date,
    *,
    repair_days: int = OPEN_USERS_REPAIR_DAYS,
    replace_window: bool = False,
    full_refresh: bool = False,
) -> None:
    """Refresh open users from `repair_days` before `as_of`, or in full if the table is missing.

    By default the window is upserted, which retains user-day rows made stale by a late-arriving
    close event. Set `replace_window` to overwrite the window and remove those rows.
    """
    table = warehouse[INT_OPEN_USERS]
    if full_refresh or not table.exists():
        history_df = build_open_users_daily(coverage, as_of, arranged=True)
        table.replace(written_on(history_df, as_of), arranged=True)
        return
    window_start = as_of - timedelta(days=repair_days)
    if replace_window:
        window_df = build_open_users_daily(
            coverage, as_of, since=window_start, arranged=True
        )
        table.replace_between(written_on(window_df, as_of), window_start, arranged=True)
    else:
        window_df = day_sets.from_spans(
            build_open_spans(coverage.rows(), as_of, since=window_start), [USER_ID]
        )
        _upsert_open_days(window_df, table, as_of)


def _upsert_open_days(updates_df: DataFrame, table: Table, as_of: date) -> None:
    """Upsert open days as day sets (monthly bitmasks) to avoid shuffling a row per user and day."""
    table.recover()
    with cached(updates_df):
        affected_partitions = table.partitions_of(
            day_sets.to_days(day_sets.union_by_key(updates_df, []), [], DATE_DAY)
        )
        existing_df = day_sets.from_days(
            table.read_partitions(affected_partitions),
            [USER_ID, "written_on"],
            DATE_DAY,
        )
        retained_df = existing_df.join(
            updates_df.withColumnRenamed("days", "fresh"), [USER_ID, "month"], "left"
        )
        retained_df = retained_df.withColumn(
            "days", F.expr("days & ~zeroifnull(fresh)")
        )
        merged_df = union_all([retained_df, written_on(updates_df, as_of)])
        daily_df = day_sets.to_days(
            merged_df, [USER_ID, "written_on"], DATE_DAY, arranged=True
        )
        table.rewrite(affected_partitions, daily_df, may_empty=False, arranged=True)


def refresh_metrics(
    warehouse: Warehouse,
    as_of: date,
    *,
    repair_days: int = METRICS_REPAIR_DAYS,
    full_refresh: bool = False,
) -> None:
    """Refresh the fact table from the stored calendar, activity and open users.

    A missing table is built in full. An incremental run upserts the repair window, which starts
    `repair_days` before the latest activity. The fact table's own dates are ignored, so a corrupt
    row cannot shift the window. Only the partitions needed for the window are read.
    """
    fact_table = warehouse[FCT_METRICS]
    activity_table = warehouse[INT_ACTIVITY]

    def build_metrics_since(start_date: date | None) -> DataFrame:
        metrics_df = build_metrics_from_daily_rows(
            get_expected_fact_days(warehouse, as_of).filter(
                is_between(DATE_DAY, start_date, None)
            ),
            activity_table.read_between(
                start_date and start_date - timedelta(days=LOOKBACK_DAYS), as_of
            ),
            warehouse[INT_OPEN_USERS].read_between(start_date, as_of),
        )
        return written_on(metrics_df, as_of)

    if full_refresh or not fact_table.exists():
        fact_table.replace(build_metrics_since(None))
    elif latest_activity_date := activity_table.outermost_partition(latest=True):
        fact_table.upsert(
            build_metrics_since(latest_activity_date - timedelta(days=repair_days))
        )


def get_expected_fact_days(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return the days a full fact table build would cover, given the stored calendar and activity."""
    first_activity_date = warehouse[INT_ACTIVITY].outermost_partition(latest=False)
    return filter_metric_days(warehouse[DIM_DATE].read(), first_activity_date, as_of)


def find_missing_days(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return days missing from the fact table, e.g. after a pause longer than its repair window."""
    return get_expected_fact_days(warehouse, as_of).join(
        warehouse[FCT_METRICS].read(), DATE_DAY, "left_anti"
    )


def record_missing_days(warehouse: Warehouse, as_of: date) -> list[date]:
    """Write the missing days to an audit table, log a warning if any, and return them sorted."""
    missing_df = (
        warehouse[MISSING_DAYS].replace(find_missing_days(warehouse, as_of)).read()
    )
    days = sorted(row[DATE_DAY] for row in missing_df.collect())
    if days:
        logger.warning(
            "The fact lacks %d days from %s to %s", len(days), days[0], days[-1]
        )
    return days

"""The status history: the three lifecycle logs combined into one event timeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    NOT_APPLIED,
    NOT_INFORMED,
    ACCOUNT_STATUS,
    STATUSES,
    ACCOUNT_TYPE,
    USER_ID,
)
from tenuremart.models.staging import stage_closed, stage_created, stage_reopened
from tenuremart.operators.rows import union_all
from tenuremart.sources.logs import (
    CLOSED,
    CREATED,
    LIFECYCLE_LOGS,
    REOPENED,
    AccountLogs,
)

EXPECTED_PERIODS_QUERY = f"SELECT {ACCOUNT_ID}, event_ts AS valid_from_at FROM {{history}} WHERE {ACCOUNT_STATUS} <> 'closed'"


def lifecycle_events(
    logs: AccountLogs, statuses: Sequence[str] = STATUSES
) -> DataFrame:
    """Union the raw lifecycle logs without cleaning them, tagging each row with its status."""
    return union_all(
        _tag_with_status(logs[LIFECYCLE_LOGS[status]], status) for status in statuses
    )


def start_events(logs: AccountLogs) -> DataFrame:
    """Return the distinct events that start a period: creations and reopenings."""
    starts = lifecycle_events(logs, ["created", "reopened"])
    return starts.select(ACCOUNT_ID, "event_ts", ACCOUNT_STATUS).distinct()


def build_status_history(
    created: DataFrame, closed: DataFrame, reopened: DataFrame
) -> DataFrame:
    """Return one row per staged event. Only creation events have a user and account type."""
    creations = _tag_with_status(created, "created").fillna(
        NOT_INFORMED, subset=[USER_ID, ACCOUNT_TYPE]
    )
    events = union_all(
        [
            creations,
            _tag_with_status(closed, "closed"),
            _tag_with_status(reopened, "reopened"),
        ]
    )
    return events.fillna(NOT_APPLIED, subset=[USER_ID, ACCOUNT_TYPE]).select(
        ACCOUNT_ID, "event_ts", ACCOUNT_STATUS, USER_ID, ACCOUNT_TYPE
    )


def build_history_from_logs(logs: AccountLogs) -> DataFrame:
    """Build the status history directly from the raw logs."""
    return build_status_history(
        stage_created(logs[CREATED]),
        stage_closed(logs[CLOSED]),
        stage_reopened(logs[REOPENED]),
    )


def build_expected_periods(history: DataFrame) -> DataFrame:
    """Return one row per event that starts a period, as the control total for the dimension."""
    return history.sparkSession.sql(EXPECTED_PERIODS_QUERY, history=history)


def _tag_with_status(df: DataFrame, status: str) -> DataFrame:
    events = df.withColumnRenamed(LIFECYCLE_LOGS[status].time, "event_ts")
    return events.withColumn(ACCOUNT_STATUS, F.lit(status))

"""Account coverage: the holders of each account and the days on which it was open.

Activity and open-user metrics need nothing else from the account lifecycle. Unlike the dimension,
coverage avoids the periods-by-creations fan-out, and an account's interval count is bounded by the
number of calendar days, however often its status changed. As in the dimension, a row with a null
start covers no days.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, ACCOUNT_STATUS, ACCOUNT_TYPE, USER_ID
from tenuremart.models.accounts import holders
from tenuremart.models.history import lifecycle_events
from tenuremart.models.staging import stage_created
from tenuremart.operators.rows import join_skewed
from tenuremart.sources.logs import CREATED, AccountLogs


class Coverage(NamedTuple):
    """Distinct `holders` (account, user, type) and each account's intervals of open days (`runs`).

    An interval has a `valid_from_date` and a `valid_to_date`, which is null while it is ongoing.
    `held_runs` is the precomputed result of `rows`, set if the source already joins the two.
    """

    holders: DataFrame
    runs: DataFrame
    held_runs: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Return one row per holder and interval, or one with null dates if a holder has none."""
        if self.held_runs is not None:
            return self.held_runs
        return join_skewed(self.holders, self.runs, [ACCOUNT_ID], "left")


def build_coverage_from_dimension(dim: DataFrame) -> Coverage:
    """Build coverage from an account dimension, keeping the longest period for each end date."""
    earliest_start = F.min("valid_from_date").alias("valid_from_date")
    intervals = dim.groupBy(ACCOUNT_ID, "valid_to_date").agg(earliest_start)
    holder_intervals = dim.groupBy(
        ACCOUNT_ID, USER_ID, ACCOUNT_TYPE, "valid_to_date"
    ).agg(earliest_start)
    return Coverage(
        dim.select(ACCOUNT_ID, USER_ID, ACCOUNT_TYPE).distinct(),
        intervals,
        holder_intervals,
    )


def build_coverage_from_logs(logs: AccountLogs) -> Coverage:
    """Build coverage directly from the raw logs, without computing individual periods."""
    creations = holders(stage_created(logs[CREATED])).filter(F.isnotnull(ACCOUNT_ID))
    return Coverage(creations.distinct(), build_open_intervals(lifecycle_events(logs)))


def build_open_intervals(events: DataFrame) -> DataFrame:
    """Return each account's intervals of consecutive open days (gaps and islands).

    An ongoing interval has a null end. If it contains closed periods, a second row ends at the
    latest close, because only days in a current period are truncated at the as-of date.
    """
    is_close = F.col(ACCOUNT_STATUS) == "closed"
    start_ts = F.when(~is_close, F.col("event_ts"))
    last_close_ts = F.max(F.when(is_close, F.col("event_ts")))
    daily_status = (
        events.dropna(subset=[ACCOUNT_ID, "event_ts"])
        .groupBy(ACCOUNT_ID, F.to_date("event_ts").alias("day"))
        .agg(
            F.bool_or(~is_close).alias("has_start"),
            F.bool_or(is_close).alias("has_close"),
            (F.min(start_ts) < last_close_ts).alias("closes_own_start"),
            F.max(start_ts).eqNullSafe(F.max("event_ts")).alias("ends_open"),
        )
    )
    account_window = Window.partitionBy(ACCOUNT_ID).orderBy("day")
    intervals = (
        daily_status.withColumn(
            "begins_open", F.lag("ends_open", 1, False).over(account_window)
        )
        .filter("begins_open OR has_start")
        .withColumn("days_on", F.datediff("day", F.lag("day").over(account_window)))
        .withColumn(
            "run",
            F.count_if(F.expr("NOT begins_open AND days_on > 1")).over(account_window),
        )
        .groupBy(ACCOUNT_ID, "run")
        .agg(
            F.min("day").alias("valid_from_date"),
            F.expr(
                "max(if(begins_open AND has_close OR closes_own_start, day, NULL)) AS ended"
            ),
            F.max_by("ends_open", "day").alias("is_going"),
        )
    )
    end_dates = F.array_distinct(
        F.array("ended", F.when(~F.col("is_going"), F.col("ended")))
    )
    return intervals.select(
        ACCOUNT_ID, "valid_from_date", F.explode(end_dates).alias("valid_to_date")
    )

"""User activity: the days on which a user transacted on an open account."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, USER_ID
from tenuremart.functions import day_masks
from tenuremart.models.coverage import Coverage, build_coverage_from_logs
from tenuremart.operators import day_sets
from tenuremart.operators.rows import join_skewed
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs


def used_days(transactions: DataFrame) -> DataFrame:
    """Return each account's set of days with a positive transaction count, whether open or not.

    Raw and staged transactions give the same result. This is the only step whose shuffle scales
    with the transaction log.
    """
    valid_transactions = transactions.filter(
        (F.col(TRANSACTION_COUNT) > 0) & F.isnotnull(ACCOUNT_ID)
    )
    return day_sets.from_days(valid_transactions, [ACCOUNT_ID], "date")


def active_days(
    transactions: DataFrame, coverage: Coverage, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's sets of active days, broken down by the coverage columns in `by`.

    A user can have multiple rows per month, one per account. Downstream consumers merge them as
    part of a shuffle they already need.
    """
    return attribute_activity_to_users(used_days(transactions), coverage, by)


def attribute_activity_to_users(
    account_days: DataFrame, coverage: Coverage, by: Sequence[str] = ()
) -> DataFrame:
    """Attribute account day sets to users, keeping only days within an open period (inclusive).

    The input has one row per account and month, regardless of transaction volume. Open intervals
    are reduced to one bitmask per row before the holders are joined. A sort-merge join keeps an
    account's months adjacent, so compression writes its id only once in the shuffle for the holder
    join. If the intervals are already joined to their holders, a single join is enough.
    """
    open_mask = day_masks.span_mask("month", "valid_from_date", "valid_to_date")
    if coverage.held_runs is not None:
        joined = account_days.join(
            coverage.held_runs.filter(F.isnotnull("valid_from_date")), ACCOUNT_ID
        )
        joined = joined.withColumn("days", F.col("days").bitwiseAND(open_mask)).filter(
            "days != 0"
        )
        return joined.select(*by, USER_ID, *account_days.columns).drop(ACCOUNT_ID)
    intervals = coverage.runs.filter(F.isnotnull("valid_from_date"))
    covered_days = (
        account_days.join(intervals.hint("merge"), ACCOUNT_ID)
        .withColumn("days", F.col("days").bitwiseAND(open_mask))
        .filter("days != 0")
    )
    covered_days = day_sets.union_by_key(
        covered_days, account_days.drop("month", "days").columns
    )
    user_days = join_skewed(coverage.holders, covered_days, [ACCOUNT_ID], "inner")
    return user_days.select(*by, USER_ID, *account_days.columns).drop(ACCOUNT_ID)


def build_activity_from_logs(logs: AccountLogs) -> DataFrame:
    """Compute `active_days` directly from the raw logs."""
    return active_days(logs[TRANSACTIONS], build_coverage_from_logs(logs))


def build_user_activity_daily(
    transactions: DataFrame, coverage: Coverage, *, arranged: bool = False
) -> DataFrame:
    """Return one row per date and active user, laid out for a write by date if `arranged` is set."""
    user_days = active_days(transactions, coverage)
    return day_sets.to_distinct_days(user_days, [USER_ID], "date", arranged=arranged)

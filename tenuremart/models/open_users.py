"""Users with an open account: the denominator of the active rate."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY, USER_ID
from tenuremart.models.coverage import Coverage
from tenuremart.operators import day_sets


def build_open_spans(
    periods: DataFrame,
    as_of: date,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Add `first_day` and `last_day` to coverage or dimension rows, dropping empty spans.

    A current period ends at `as_of`; a close date after `as_of` is not capped. `since` and `until`
    clip the spans, so that a repair window never expands earlier history.
    """
    return (
        periods.filter(F.isnotnull("valid_from_date"))
        .withColumn("first_day", F.greatest("valid_from_date", F.lit(since)))
        .withColumn(
            "last_day", F.least(F.coalesce("valid_to_date", F.lit(as_of)), F.lit(until))
        )
        .filter("first_day <= last_day")
    )


def open_days(coverage: Coverage, as_of: date, by: Sequence[str] = ()) -> DataFrame:
    """Return each user's set of days with an open account through `as_of`, grouped by `by`."""
    return day_sets.from_spans(
        build_open_spans(coverage.rows(), as_of, until=as_of), [*by, USER_ID]
    )


def build_open_users_daily(
    coverage: Coverage,
    as_of: date,
    since: date | None = None,
    until: date | None = None,
    *,
    arranged: bool = False,
) -> DataFrame:
    """Return one row per day and user with an open account.

    If `arranged` is true, the rows are clustered for a date-partitioned write. Each user's periods
    are merged before being exploded into days, so the large result needs no `distinct`.
    """
    monthly_sets = day_sets.split_spans_by_month(
        build_open_spans(coverage.rows(), as_of, since, until)
    )
    return day_sets.to_distinct_days(
        monthly_sets, [USER_ID], DATE_DAY, arranged=arranged
    )

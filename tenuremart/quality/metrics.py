"""Checks and audits on the daily fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACTIVE_RATE, DATE_DAY, OPEN_USERS, SEVEN_DAY_ACTIVE
from tenuremart.functions.labels import all_matching_labels
from tenuremart.models.metrics import COUNT_COLUMNS


def check_metric_bounds(fact: DataFrame) -> DataFrame:
    """Return one row per day and `violation` of the metric bounds.

    A day fails if its rate is out of bounds or missing, or if active users exceed open users.
    The last rule also catches active users on a day with no open users, where the rate is null.
    """
    violations = all_matching_labels(
        {
            "rate_out_of_bounds": ~F.col(ACTIVE_RATE).between(0, 1),
            "rate_missing": F.isnull(ACTIVE_RATE) & (F.col(OPEN_USERS) > 0),
            "active_exceeds_open": F.col(SEVEN_DAY_ACTIVE) > F.col(OPEN_USERS),
        }
    )
    violation = F.explode(violations).alias("violation")
    return fact.select(DATE_DAY, violation, SEVEN_DAY_ACTIVE, OPEN_USERS, ACTIVE_RATE)


def compute_metric_drift(
    stored: DataFrame, rebuilt: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the counts that differ between two fact tables, with `extra_columns` from `stored`.

    If a day is missing from either table, all of its counts are reported as different.
    """
    stored = stored.unpivot(
        [DATE_DAY, *extra_columns], list(COUNT_COLUMNS), "metric", "stored_value"
    )
    rebuilt = rebuilt.unpivot(DATE_DAY, list(COUNT_COLUMNS), "metric", "rebuilt_value")
    return (
        stored.join(rebuilt, [DATE_DAY, "metric"], "full")
        .filter("stored_value IS DISTINCT FROM rebuilt_value")
        .select(DATE_DAY, "metric", "stored_value", "rebuilt_value", *extra_columns)
    )

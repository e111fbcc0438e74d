"""As-of joins that union both sides into one timeline, so row pairs are never generated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.functions.dates import epoch_hours
from tenuremart.operators.rows import ROW_WEIGHT, union_all, get_row_weight
from tenuremart.operators.running import RunningAggregate, with_running_aggregates
from tenuremart.session import materialize


def find_next_match(
    events: DataFrame, key: str, time_col: str, is_match: Column, *, inclusive: bool
) -> DataFrame:
    """For each non-matching event, find the next matching event with the same key.

    Returns distinct (`key`, `time_col`, `matched_at`) rows. `inclusive` allows a match at the same
    timestamp. Events with a null timestamp neither find a match nor serve as one.
    """
    flagged = events.select(key, time_col, is_match.alias("_is_match"))
    flagged = flagged.filter(F.isnotnull(time_col) | ~F.col("_is_match"))
    tiebreaker = F.desc("_is_match") if inclusive else F.asc("_is_match")
    with_next_match = with_running_aggregates(
        flagged,
        [key],
        slice_by=epoch_hours(time_col),
        refine_by=F.unix_micros(time_col),
        order_by=[F.desc_nulls_first(time_col), tiebreaker],
        descending=True,
        distinct=True,
        matched_at=RunningAggregate(F.min, F.when(F.col("_is_match"), F.col(time_col))),
    )
    return with_next_match.filter(~F.col("_is_match")).select(
        key, time_col, "matched_at"
    )


def join_version_as_of(
    requests: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    *,
    valid_from: str,
    valid_to: str,
    prefer_least: Sequence[str] = (),
) -> DataFrame:
    """Join each request to the version whose period `[valid_from, valid_to)` contains its timestamp.

    `matching_rows` counts all matching versions. The other columns come from the version with the
    latest start, with ties broken by the lowest `prefer_least`, and are null if nothing matches.
    Periods may overlap, but within a key a version that starts later must not end earlier.
    """
    attribute_cols = versions.drop(key, valid_from, *prefer_least, ROW_WEIGHT).columns
    preferred_version = F.min(F.struct(*prefer_least, *attribute_cols))
    periods = (
        versions.dropna(subset=[key, valid_from])
        .groupBy(key, valid_from, valid_to)
        .agg(
            F.sum(get_row_weight(versions)).alias("copies"),
            preferred_version.alias("best"),
        )
    )
    start_event = F.struct(
        F.col(valid_from).alias(time_col),
        F.col("copies").alias("_change"),
        F.struct(valid_from, "best").alias("_opened"),
    )
    end_event = F.struct(
        F.col(valid_to).alias(time_col),
        (-F.col("copies")).alias("_change"),
        F.lit(None).alias("_opened"),
    )
    boundaries = periods.select(key, F.inline(F.array(start_event, end_event))).filter(
        F.isnotnull(time_col)
    )
    request_times = requests.select(key, time_col).dropna().distinct()
    timeline = with_running_aggregates(
        materialize(union_all([boundaries, request_times]), "timeline"),
        [key],
        slice_by=epoch_hours(time_col),
        refine_by=F.unix_micros(time_col),
        order_by=[time_col, F.isnull("_change")],
        matching_rows=RunningAggregate(F.sum, F.col("_change")),
        _latest=RunningAggregate(F.max, F.col("_opened")),
    )
    matches = timeline.filter(
        F.isnull("_change") & (F.col("matching_rows") > 0)
    ).select(key, time_col, "matching_rows", f"_latest.{valid_from}", "_latest.best.*")
    return requests.join(matches, [key, time_col], "left").fillna(
        0, subset=["matching_rows"]
    )

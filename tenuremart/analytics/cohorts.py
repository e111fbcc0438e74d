"""Cohort retention, growth accounting and Markov chain projection of user states."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import USER_ID
from tenuremart.functions.dates import date_range, trunc_to_month, month_diff
from tenuremart.models.coverage import Coverage
from tenuremart.models.metrics import find_first_positive_day, join_counts_to_spine
from tenuremart.operators import day_sets
from tenuremart.session import create_small_dataframe

USER_STATES = ("active", "idle", "closed")


def compute_monthly_retention(
    activity: DataFrame, coverage: Coverage, as_of: date
) -> DataFrame:
    """Compute the retention triangle: the share of each signup cohort active in each month."""
    cohorts = (
        coverage.rows()
        .filter(F.col("valid_from_date") <= as_of)
        .groupBy(USER_ID)
        .agg(trunc_to_month(F.min("valid_from_date")).alias("cohort_month"))
    )
    active_counts = (
        day_sets.between(activity, None, as_of)
        .select(USER_ID, "month")
        .distinct()
        .join(cohorts, USER_ID)
        .groupBy(
            "cohort_month", month_diff("cohort_month", "month").alias("months_since")
        )
        .agg(F.count("*").alias("active_users"))
    )
    month_offsets = F.sequence(F.lit(0), month_diff("cohort_month", F.lit(as_of)))
    cohort_spine = (
        cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_users"))
        .withColumn("months_since", F.explode(month_offsets))
    )
    return (
        cohort_spine.join(active_counts, ["cohort_month", "months_since"], "left")
        .fillna(0)
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_weekly_growth(activity: DataFrame, as_of: date) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count lapsed users."""
    activity = day_sets.between(activity, None, as_of)
    user_weeks = day_sets.count_days_per_week(
        day_sets.union_by_key(activity, [USER_ID]), [USER_ID], ["days"]
    )
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy(USER_ID).orderBy("week_start")
    )
    days_since_previous = F.col("days_away")
    counts = (
        user_weeks.withColumn(
            "days_away", F.datediff("week_start", previous_active_week)
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(days_since_previous.isNull()).alias("new_users"),
            F.count_if(days_since_previous == 7).alias("retained_users"),
            F.count_if(days_since_previous > 7).alias("returning_users"),
        )
    )
    # Emit each week's counts twice: for that week, and as the next week's baseline for lapsed users.
    is_same_week = F.col("ahead") == 0
    same_week_sums = {
        name: F.sum(F.when(is_same_week, F.col(name)).otherwise(0))
        for name in counts.columns[1:]
    }
    lapsed = F.sum(
        F.when(is_same_week, -F.col("retained_users")).otherwise(F.col("active_users"))
    )
    counts = (
        counts.withColumn("ahead", F.explode(F.lit([0, 7])))
        .groupBy(F.date_add("week_start", "ahead").alias("week_start"))
        .agg(
            *[total.alias(name) for name, total in same_week_sums.items()],
            lapsed.alias("lapsed_users")
        )
    )
    week_starts = date_range(F.col("first_day"), F.lit(as_of), step_days=7)
    first_week = find_first_positive_day(counts, "active_users", "week_start")
    return join_counts_to_spine(
        first_week.select(F.explode(week_starts).alias("week_start")), counts
    )


def count_weekly_transitions(user_masks: DataFrame, as_of: date) -> DataFrame:
    """Count user transitions from `state` to `next_state` between consecutive weeks.

    `user_masks` has `active` and `open` bitmasks up to `as_of`. The last week has no successor, so
    rows with a null `next_state` count users by their current state. Closed weeks are not expanded
    into rows: their transitions are derived from the length of the gaps between open weeks.
    """
    exclusive_end = as_of + timedelta(days=7 - as_of.weekday())
    user_window = Window.partitionBy(USER_ID).orderBy("week_start")
    next_open_week = F.coalesce(
        F.lead("week_start").over(user_window), F.lit(exclusive_end)
    )
    user_weeks = (
        day_sets.count_days_per_week(user_masks, [USER_ID], ["active", "open"])
        .withColumn("own", F.when(F.col("active") > 0, "active").otherwise("idle"))
        .withColumn("following", F.lead("own").over(user_window))
        .withColumn(
            "gap", (F.datediff(next_open_week, "week_start") / 7 - 1).cast("int")
        )
    )

    def transition(state: Column, next_state: Column, count: Column | int) -> Column:
        return F.struct(
            state.alias("state"),
            next_state.alias("next_state"),
            F.lit(count).alias("moves"),
        )

    current = F.col("own")
    next_open = F.col("following")
    closed = F.lit("closed")
    gap = F.col("gap")
    transitions = F.when(
        gap == 0, F.array(transition(current, next_open, 1))
    ).otherwise(
        F.array(
            transition(current, closed, 1),
            transition(closed, closed, gap - 1),
            transition(closed, next_open, 1),
        )
    )
    grouped = user_weeks.select(F.inline(transitions)).groupBy("state", "next_state")
    return grouped.agg(F.sum("moves").alias("moves"))


def project_states(transitions: DataFrame, weeks_ahead: int = 26) -> DataFrame:
    """Project expected users per state and week with a Markov chain fitted to `transitions`.

    `transitions` has at most twelve rows, so it is safe to collect. A state with no observed
    outgoing transitions (including self-transitions) is treated as absorbing.
    """
    counts = {(row.state, row.next_state): row.moves for row in transitions.collect()}
    expected_users = np.array(
        [counts.get((state, None), 0) for state in USER_STATES], dtype=float
    )
    count_matrix = np.array(
        [[counts.get((src, dst), 0) for dst in USER_STATES] for src in USER_STATES],
        dtype=float,
    )
    count_matrix += np.diag(count_matrix.sum(axis=1) == 0)
    transition_matrix = count_matrix / count_matrix.sum(axis=1, keepdims=True)

    rows = []
    for week in range(weeks_ahead + 1):
        rows += [
            (week, state, float(users))
            for state, users in zip(USER_STATES, expected_users, strict=True)
        ]
        expected_users = expected_users @ transition_matrix
    schema = "weeks_ahead int, user_state string, expected_users double"
    return create_small_dataframe(transitions.sparkSession, rows, schema)

"""Two-week forecasts of daily active users per cohort.

A single Poisson regression fits a per-cohort level plus effects shared by all cohorts: decay with
cohort age, and weekly and monthly seasonality. The forecast is the fitted trend, scaled by each
cohort's recent ratio of actual to fitted users.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.columns import DATE_DAY, USER_ID
from tenuremart.operators import day_sets
from tenuremart.operators.spans import fill_missing_days
from tenuremart.session import materialize

HORIZON_DAYS = 14
RECENT_DAYS = 14

# A residual shared by all cohorts is partly seasonal, so only this fraction is carried forward.
SHARED_RESIDUAL_WEIGHT = 0.5

# Strength of the prior that shrinks coefficients towards zero, in active users. It stabilizes fits
# on small samples and is negligible on large ones, so the same method works at any scale.
PRIOR_USERS = 1.0


def cohort_series(activity: DataFrame, until: date) -> DataFrame:
    """Return gap-filled daily `actual_users` per cohort, defined by month of first activity."""
    user_months = day_sets.union_by_key(
        day_sets.between(activity, None, until), [USER_ID]
    ).select(
        F.min("month").over(Window.partitionBy(USER_ID)).alias("cohort_month"),
        "month",
        F.col("days").alias("actual_users"),
    )
    daily_counts = day_sets.count_per_day(
        user_months, ["actual_users"], DATE_DAY, ["cohort_month"]
    )
    return fill_missing_days(daily_counts, ["cohort_month"], DATE_DAY, until)


def forecast_cohorts(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return forecast and actual users for the two weeks starting at `cutoff`.

    The forecast uses only activity before the cutoff. The newest cohort is excluded because it is
    still growing as users join.
    """
    newest_cohort = (cutoff - timedelta(days=1)).replace(day=1)
    series = cohort_series(activity, until=cutoff + timedelta(days=HORIZON_DAYS - 1))
    series = materialize(
        series.filter(F.col("cohort_month") < newest_cohort), "cohort-series"
    )

    is_training = (F.col(DATE_DAY) > F.last_day("cohort_month")) & (
        F.col(DATE_DAY) < cutoff
    )
    is_recent = F.datediff(F.lit(cutoff), DATE_DAY).between(1, RECENT_DAYS)
    recent_actual = F.sum(F.when(is_recent, F.col("actual_users")))
    recent_trend = F.sum(F.when(is_recent, F.col("trend")))

    user_days = dict(
        series.filter(is_training).groupBy("cohort_month").sum("actual_users").collect()
    )
    if user_days:
        features_df = _add_features(series, sorted(user_days))
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual_users",
            predictionCol="trend",
            regParam=PRIOR_USERS / (sum(user_days.values()) + 1),
        )
        fitted = regression.fit(features_df.filter(is_training)).transform(features_df)
    else:
        fitted = series.withColumn("trend", F.lit(1.0))
    shared_ratio = (
        fitted.agg(F.try_divide(recent_actual, recent_trend)).first()[0] or 1.0
    )

    cohort_window = Window.partitionBy("cohort_month")
    cohort_ratio = F.zeroifnull(
        F.try_divide(
            recent_actual.over(cohort_window), recent_trend.over(cohort_window)
        )
    )
    forecast = (
        F.col("trend") * cohort_ratio / shared_ratio ** (1 - SHARED_RESIDUAL_WEIGHT)
    )
    forecast_df = fitted.select(
        "cohort_month", DATE_DAY, forecast.alias("forecast_users"), "actual_users"
    )
    return forecast_df.filter(F.col(DATE_DAY) >= cutoff)


def _add_features(series: DataFrame, cohorts: list[date]) -> DataFrame:
    age_in_months = F.greatest(F.datediff(DATE_DAY, "cohort_month") - 15, F.lit(1)) / 30
    features = {
        "age": age_in_months,
        "log_age": F.log(age_in_months),
        **{f"weekday_{n}": F.weekday(DATE_DAY) == n for n in range(1, 7)},
        **{f"after_day_{n}": F.dayofmonth(DATE_DAY) > n for n in range(5, 30, 5)},
        **{
            f"cohort_{month:%Y_%m}": F.col("cohort_month") == month
            for month in cohorts[1:]
        },
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(series.withColumns(features))

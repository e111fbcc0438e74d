"""User segmentation by weekday and weekend transaction frequency."""

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import USER_ID
from tenuremart.operators import day_sets
from tenuremart.session import run_concurrently, materialize, create_small_dataframe
from tenuremart.sources.relation import Relation

RATE_COLUMNS = ("weekday_rate", "weekend_rate")

SEGMENT_CENTROIDS = Relation(
    "model",
    "habit_segment_centres",
    "The centre of each habit segment, numbered from the least active to the most.",
    "segment int, weekday_rate double, weekend_rate double",
    key=("segment",),
)


def habit_rates(activity: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the fraction of weekdays and weekend days with activity, per user active in the range."""
    days = [
        start_date + timedelta(days=n) for n in range((end_date - start_date).days + 1)
    ]
    num_weekdays = sum(day.weekday() < 5 for day in days)
    user_activity = day_sets.union_by_key(
        day_sets.between(activity, start_date, end_date), [USER_ID]
    )
    is_weekday = F.weekday("date") < 5
    return (
        day_sets.to_days(user_activity, [USER_ID], "date")
        .groupBy(USER_ID)
        .agg(
            (F.count_if(is_weekday) / max(num_weekdays, 1)).alias("weekday_rate"),
            (F.count_if(~is_weekday) / max(len(days) - num_weekdays, 1)).alias(
                "weekend_rate"
            ),
        )
    )


def fit_centroids(
    rates: DataFrame, num_segments: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Fit k-means to the users' rates and return the centroids of the lowest-cost restart.

    Users with identical rates are aggregated into one weighted point, which gives the same
    centroids. The number of points then depends on the length of the date range, not the user count.
    """
    spark = rates.sparkSession
    points = materialize(
        rates.groupBy(*RATE_COLUMNS).count().orderBy(*RATE_COLUMNS), "habits"
    )
    centroids = [
        tuple(row) for row in points.select(*RATE_COLUMNS).take(num_segments + 1)
    ]
    if len(centroids) > num_segments:
        vectors = VectorAssembler(
            inputCols=list(RATE_COLUMNS), outputCol="features"
        ).transform(points)
        estimators = [
            KMeans(k=num_segments, seed=seed, weightCol="count")
            for seed in range(num_restarts)
        ]
        models = run_concurrently(
            spark, [partial(estimator.fit, vectors) for estimator in estimators]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    rows = [
        (segment_id, *centroid)
        for segment_id, centroid in enumerate(sorted(centroids, key=sum))
    ]
    return create_small_dataframe(spark, rows, SEGMENT_CENTROIDS.columns)


def assign_segments(rates: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each user to the `segment` with the nearest stored centroid."""
    centroid_array = centroids.agg(
        F.collect_list(F.struct("segment", *RATE_COLUMNS))
    ).scalar()
    distances = F.transform(
        "centres",
        lambda centroid: F.struct(
            sum((centroid[name] - F.col(name)) ** 2 for name in RATE_COLUMNS).alias(
                "distance"
            ),
            centroid["segment"].alias("segment"),
        ),
    )
    nearest_segment = F.array_min(distances)["segment"].alias("segment")
    return rates.withColumn("centres", centroid_array).select(
        *rates.columns, nearest_segment
    )

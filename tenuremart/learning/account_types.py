"""Predict a product type for accounts whose source type is missing or unrecognised."""

from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import (
    ACCOUNT_ID,
    TRANSACTION_COUNT,
    PRODUCT_TYPES,
    ACCOUNT_STATUS,
    ACCOUNT_TYPE,
    USER_ID,
)
from tenuremart.functions.labels import label_rank
from tenuremart.learning import classifier
from tenuremart.models.history import lifecycle_events
from tenuremart.models.staging import stage_transactions
from tenuremart.operators.rows import join_skewed
from tenuremart.session import materialize
from tenuremart.sources.logs import TRANSACTIONS, AccountLogs
from tenuremart.sources.relation import Relation

TYPE_SUGGESTIONS = Relation(
    "model",
    "account_type_suggestions",
    "Predicted product types. They are only suggestions and never enter the dimension.",
    f"{ACCOUNT_ID} string, known_type string, predicted_type string",
    key=(ACCOUNT_ID,),
)


def suggest_types(logs: AccountLogs, as_of: date, model_path: str) -> DataFrame:
    """Predict the product type of unlabelled accounts and of a labelled holdout set.

    Accounts first created on a day of the month divisible by five are held out, so that the
    output can be used to evaluate prediction accuracy.
    """
    profiles_df = materialize(account_profiles(logs, as_of), "account-profiles")
    needs_prediction = F.isnull("known_type") | F.col("is_held_out")
    classifier.train(
        RandomForestClassifier(numTrees=20, maxDepth=7, seed=0),
        profiles_df.filter(~needs_prediction).withColumn(
            "label", label_rank("known_type", PRODUCT_TYPES) - 1
        ),
        [
            name
            for name in profiles_df.columns
            if name not in (ACCOUNT_ID, "known_type", "is_held_out")
        ],
        classes=len(PRODUCT_TYPES),
        path=model_path,
    )
    predicted_type = F.get(F.lit(list(PRODUCT_TYPES)), "prediction").alias(
        "predicted_type"
    )
    scored_df = classifier.score(profiles_df.filter(needs_prediction), model_path)
    return scored_df.select(ACCOUNT_ID, "known_type", predicted_type)


def account_profiles(logs: AccountLogs, as_of: date) -> DataFrame:
    """Return each created account's `known_type` label and its type-independent features."""
    accounts_df = _build_lifecycle_features(logs, as_of)
    holders_df = accounts_df.groupBy(USER_ID).agg(
        F.count("*").alias("holder_accounts"), F.min("created_ts").alias("holder_since")
    )
    joined_df = join_skewed(accounts_df, holders_df, [USER_ID], "left")
    return joined_df.join(
        _build_usage_features(logs, as_of), ACCOUNT_ID, "left"
    ).select(
        ACCOUNT_ID,
        "known_type",
        F.coalesce(F.dayofmonth("created_ts") % 5 == 0, F.lit(False)).alias(
            "is_held_out"
        ),
        "is_shared",
        "closes",
        "reopenings",
        "lifetime_days",
        "holder_accounts",
        (F.unix_seconds("created_ts") - F.unix_seconds("holder_since")).alias(
            "holder_age"
        ),
        "used_days",
        (F.col("used_days") / F.col("lifetime_days")).alias("use_rate"),
        "mean_log_count",
        "weekend_share",
    )


def _build_lifecycle_features(logs: AccountLogs, as_of: date) -> DataFrame:
    is_creation = F.col(ACCOUNT_STATUS) == "created"
    is_close = F.col(ACCOUNT_STATUS) == "closed"
    created_ts = F.min(F.when(is_creation, F.col("event_ts")))
    last_close_ts = F.max(F.when(is_close, F.col("event_ts")))
    end_date = F.least(
        F.when(last_close_ts == F.max("event_ts"), F.to_date(last_close_ts)),
        F.lit(as_of),
    )
    accounts_df = (
        lifecycle_events(logs)
        .groupBy(ACCOUNT_ID)
        .agg(
            F.bool_or(is_creation).alias("was_created"),
            F.min(
                F.when(F.col(ACCOUNT_TYPE).isin(*PRODUCT_TYPES), F.col(ACCOUNT_TYPE))
            ).alias("known_type"),
            F.min(USER_ID).alias(USER_ID),
            (F.min(USER_ID) != F.max(USER_ID)).cast("int").alias("is_shared"),
            created_ts.alias("created_ts"),
            F.greatest(F.datediff(end_date, created_ts), F.lit(1)).alias(
                "lifetime_days"
            ),
            F.count_if(is_close).alias("closes"),
            F.count_if(F.col(ACCOUNT_STATUS) == "reopened").alias("reopenings"),
        )
    )
    return accounts_df.filter(F.col("was_created") & F.isnotnull(ACCOUNT_ID))


def _build_usage_features(logs: AccountLogs, as_of: date) -> DataFrame:
    activity_df = logs[TRANSACTIONS].filter(
        (F.col(TRANSACTION_COUNT) > 0) & (F.col("date") <= as_of)
    )
    return (
        stage_transactions(activity_df)
        .groupBy(ACCOUNT_ID)
        .agg(
            F.count("*").alias("used_days"),
            F.avg(F.log(TRANSACTION_COUNT)).alias("mean_log_count"),
            F.avg((F.weekday("date") >= 5).cast("int")).alias("weekend_share"),
        )
    )

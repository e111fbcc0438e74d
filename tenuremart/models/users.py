"""The user dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, USER_ID
from tenuremart.functions.day_masks import earliest_day, latest_day
from tenuremart.functions.keys import user_key
from tenuremart.models.accounts import holders
from tenuremart.operators import day_sets
from tenuremart.operators.rows import join_skewed


def dim_user(
    periods: DataFrame, creations: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one row per account holder, summarizing their accounts and active days.

    A stored account dimension can be passed as both `periods` and `creations`.
    """
    account_lifetimes = periods.groupBy(ACCOUNT_ID).agg(
        F.bool_or(F.isnull("valid_to_at")).alias("is_current"),
        F.min("valid_from_at").alias("opened_at"),
        F.max("valid_to_at").alias("closed_at"),
    )
    account_holders = holders(creations).select(ACCOUNT_ID, USER_ID).distinct()
    user_accounts = join_skewed(
        account_holders, account_lifetimes, [ACCOUNT_ID], "inner"
    )
    account_summary = user_accounts.groupBy(USER_ID).agg(
        user_key(USER_ID).alias("user_sk"),
        F.count("*").alias("accounts"),
        F.count_if("is_current").alias("current_accounts"),
        F.min("opened_at").alias("first_opened_at"),
        F.max("closed_at").alias("last_closed_at"),
    )
    monthly_activity = day_sets.union_by_key(activity, [USER_ID])
    activity_summary = monthly_activity.groupBy(USER_ID).agg(
        F.min(earliest_day("month", F.col("days"))).alias("first_active_date"),
        F.max(latest_day("month", F.col("days"))).alias("last_active_date"),
        F.sum(F.bit_count("days")).alias("active_days"),
    )
    return account_summary.join(activity_summary, USER_ID, "left").fillna(
        0, subset=["active_days"]
    )

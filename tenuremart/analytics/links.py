"""Connected components of users linked by accounts logged under more than one holder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, USER_ID
from tenuremart.operators.components import connected_components
from tenuremart.operators.rows import join_skewed
from tenuremart.session import materialize


def group_linked_users(creation_events: DataFrame) -> DataFrame:
    """Return each user's group ID (its minimum user ID) and the group's user and account counts.

    Takes raw creation events because staging keeps only one holder per account. Holders are linked
    to the account's minimum user ID rather than pairwise, and the account is counted for that user.
    """
    holders = creation_events.select(ACCOUNT_ID, USER_ID).dropna().distinct()
    min_holders = holders.groupBy(ACCOUNT_ID).agg(F.min(USER_ID).alias("lead"))
    edges = materialize(
        join_skewed(holders, min_holders, [ACCOUNT_ID], "inner").select(
            USER_ID, "lead"
        ),
        "holdings",
    )
    members = (
        edges.groupBy(USER_ID)
        .agg(F.count_if(F.col(USER_ID) == F.col("lead")).alias("accounts"))
        .join(connected_components(edges).toDF(USER_ID, "component"), USER_ID, "left")
        .withColumn("component", F.coalesce("component", USER_ID))
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min(USER_ID).alias("group_id"),
        F.count("*").alias("group_users"),
        F.sum("accounts").alias("group_accounts"),
    )
    return join_skewed(members, groups, ["component"], "inner").drop(
        "component", "accounts"
    )

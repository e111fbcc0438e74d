"""Queries against the current state of the stored marts, without reading the raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_TYPE, USER_ID
from tenuremart.functions.labels import first_matching_label
from tenuremart.models import lookups
from tenuremart.models.relations import DIM_ACCOUNT, DIM_DATE
from tenuremart.sources.tables import Warehouse

LOOKUP_RESULT_COLUMNS = (
    "matching_rows",
    "account_sk",
    USER_ID,
    ACCOUNT_TYPE,
    "valid_from_at",
    "valid_to_at",
)


def lookup_accounts_as_of(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Join each distinct request to the account version that was valid at `lookup_ts`."""
    return lookups.join_accounts_as_of(
        requests.distinct(), warehouse[DIM_ACCOUNT].read(), "lookup_ts"
    )


def current_accounts(warehouse: Warehouse) -> DataFrame:
    """Return the current periods in the stored account dimension, with owner and account type."""
    return lookups.current_accounts(warehouse[DIM_ACCOUNT].read())


def periods_with_calendar(warehouse: Warehouse) -> DataFrame:
    """Return the stored account periods with calendar attributes for their open and close dates."""
    return lookups.join_periods_to_calendar(
        warehouse[DIM_ACCOUNT].read(), warehouse[DIM_DATE].read()
    )


def diff_lookup_results(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label each current lookup result with an `outcome`: 'found', 'lost', 'revised' or 'same'."""
    joined = current.join(
        previous.select(
            "lookup_id", F.struct(*LOOKUP_RESULT_COLUMNS).alias("previous")
        ),
        "lookup_id",
    )
    has_match = F.col("matching_rows") > 0
    had_match = F.col("previous.matching_rows") > 0
    outcome_conditions = {
        "found": has_match & ~had_match,
        "lost": had_match & ~has_match,
        "revised": F.struct(*LOOKUP_RESULT_COLUMNS) != F.col("previous"),
    }
    return joined.select(
        "lookup_id",
        first_matching_label(outcome_conditions, otherwise="same").alias("outcome"),
        *LOOKUP_RESULT_COLUMNS,
        F.col("previous.account_sk").alias("previous_account_sk"),
        F.col("previous.valid_to_at").alias("previous_valid_to_at"),
    )

"""Feed ingestion jobs that run on a directory of raw sources."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenuremart.analytics.marts import lookup_accounts_as_of, diff_lookup_results
from tenuremart.defaults import AS_OF, WEEK
from tenuremart.feed.ingest import (
    ingest,
    read_ingested_lines,
    load_deliveries,
    ingest_and_union_logs,
)
from tenuremart.models.relations import FCT_METRICS
from tenuremart.plans.queries import with_refreshed_flag
from tenuremart.session import materialize
from tenuremart.sources.logs import FEED, LOOKUPS, AccountLogs
from tenuremart.sources.tables import Warehouse


def feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse valid feed lines, quarantine invalid ones, and return every ingested line."""
    warehouse = Warehouse.scratch(spark)
    ingest(FEED.read(spark, source_dir), warehouse)
    return read_ingested_lines(warehouse)

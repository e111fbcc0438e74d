"""Tests for the most date-sensitive queries, on synthetic banks with very short and long histories."""

from datetime import date

import pytest

from tenuremart.analytics import queries as analytics
from tenuremart.analytics import sql as analytics_sql
from tenuremart.models import queries as models
from tenuremart.models import sql as models_sql
from tenuremart.quality import queries as quality
from tenuremart.quality import sql as quality_sql
from tests.bank import generate_dirty_sources, write_sources
from tests.compare import assert_matches_sql, parametrize_queries

pytestmark = pytest.mark.slow

# One history is shorter than every window and has many ties; the other predates the date dimension.
BANK_CONFIGS = {
    "five_days": {"seed": 11, "accounts": 12, "first_day": date(2024, 3, 27)},
    "eight_years": {"seed": 23, "accounts": 30, "first_day": date(2016, 2, 20)},
}


@pytest.fixture(scope="module", params=BANK_CONFIGS)
def dirty_dir(request, tmp_path_factory):
    source_rows = generate_dirty_sources(**BANK_CONFIGS[request.param])
    return write_sources(tmp_path_factory.mktemp(request.param), source_rows)


@parametrize_queries(
    {
        models.dim_account_build: models_sql.ACCOUNT_DIMENSION,
        models.open_users_daily: models_sql.OPEN_USERS,
        models.user_metrics_daily: models_sql.USER_METRICS,
        quality.check_alternation: quality_sql.EVENTS_OUT_OF_ORDER,
        quality.check_no_overlap: quality_sql.OVERLAPPING_PERIODS,
        quality.metric_restatements: quality_sql.METRIC_RESTATEMENTS,
        analytics.accounts_as_of: analytics_sql.ACCOUNTS_AS_OF,
        analytics.user_open_spans: analytics_sql.USER_OPEN_SPANS,
        analytics.account_flows_daily: analytics_sql.ACCOUNT_FLOWS,
        analytics.dormant_accounts: analytics_sql.DORMANT_ACCOUNTS,
        analytics.user_metrics_eligible_only: analytics_sql.ELIGIBLE_ONLY_METRICS,
        analytics.rolling_active_windows: analytics_sql.ROLLING_ACTIVE_USERS,
        analytics.active_users_calendar_rollup: analytics_sql.CALENDAR_ROLLUP,
        analytics.metrics_prior_year: analytics_sql.PRIOR_YEAR,
        analytics.cohort_retention_monthly: analytics_sql.MONTHLY_RETENTION,
        analytics.growth_accounting_weekly: analytics_sql.WEEKLY_GROWTH,
    }
)
def test_query_matches_reference_sql(spark, dirty_dir, query, statement):
    assert_matches_sql(query(spark, dirty_dir), statement, dirty_dir)

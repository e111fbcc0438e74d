"""Tests for feed validation and ingestion. All payloads are synthetic, and many are malformed."""

from datetime import UTC, date, datetime

import pytest

from tenuremart.feed import queries, sql
from tenuremart.feed.ingest import (
    REJECTED_LINES,
    ingest,
    read_ingested_lines,
)
from tenuremart.models.relations import FCT_METRICS, STG_TRANSACTIONS
from tenuremart.session import create_small_dataframe
from tenuremart.sources.logs import FEED
from tests.bank import jan
from tests.compare import assert_matches_sql, assert_rows_equal, parametrize_queries

BAD_VALUE = "bad_value"
NOON = datetime(2024, 2, 29, 12, tzinfo=UTC)

TIMESTAMP_CASES = {
    '"2024-02-29 12:00:00"': NOON,
    '"2024-02-29T12:00:00Z"': NOON,
    '"2024-02-29T12:00:00.5"': NOON.replace(microsecond=500000),
    '"2024-02-29 13:00:00.000001+01:00"': NOON.replace(microsecond=1),
    '"2024-02-29T11:30:00-00:30"': NOON,
    '"2024-03-01T11:00:00+23:00"': NOON,
    "null": None,
    '"2023-02-29 12:00:00"': BAD_VALUE,
    '"2024-02-29 24:00:00"': BAD_VALUE,
    '"2024-02-29 12:00:60"': BAD_VALUE,
    '"2024-02-29 12:00"': BAD_VALUE,
    '"2024-02-29 12:00:00."': BAD_VALUE,
    '"2024-02-29 12:00:00.1234567"': BAD_VALUE,
    '"2024-02-29 12:00:00+0100"': BAD_VALUE,
    '"2024-02-29 12:00:00\\n"': BAD_VALUE,
    '"2024-02-29"': BAD_VALUE,
    '""': BAD_VALUE,
    "1712050000": BAD_VALUE,
}
DATE_CASES = {
    '"2024-02-29"': date(2024, 2, 29),
    '"2024-02-30"': BAD_VALUE,
    '"0000-01-01"': BAD_VALUE,
    '"2024-2-9"': BAD_VALUE,
    '" 2024-02-29"': BAD_VALUE,
    '"2024-02-29T00:00:00"': BAD_VALUE,
    "20240229": BAD_VALUE,
}
BIGINT_CASES = {
    "-3": -3,
    '"007"': 7,
    "9223372036854775807": 2**63 - 1,
    '"-9223372036854775808"': -(2**63),
    "9223372036854775808": BAD_VALUE,
    '"9223372036854775808"': BAD_VALUE,
    "1" * 1001: BAD_VALUE,
    f'"{"0" * 1001}7"': 7,
    "2.0": BAD_VALUE,
    "1e3": BAD_VALUE,
    '"+1"': BAD_VALUE,
    '" 1"': BAD_VALUE,
    '"\\u0661"': BAD_VALUE,
    "true": BAD_VALUE,
    "[1]": BAD_VALUE,
}
STRING_CASES = {
    '" \\u00e9\\"\\n"': ' é"\n',
    '""': "",
    '"null"': "null",
    "7": BAD_VALUE,
    "{}": BAD_VALUE,
}
STRING_CASES |= {
    r'"\ud800"': BAD_VALUE,
    r'"\uD83D\uDE00\uDE00"': BAD_VALUE,
    r'"\ud83d\ude00"': "\U0001f600",
    r'"\\ud800"': r"\ud800",
    f'"{"1" * 60_000}"': "1" * 60_000,
}


def make_feed_df(spark, source_table, payloads):
    rows = [
        (line_id, source_table, payload, jan(13))
        for line_id, payload in enumerate(payloads)
    ]
    return create_small_dataframe(spark, rows, FEED.columns)


@parametrize_queries({queries.feed_ingest: sql.INGESTED_LINES})
def test_job_matches_reference_sql(spark, source_dir, query, statement):
    assert_matches_sql(query(spark, source_dir), statement, source_dir)


def test_ingest_is_idempotent(spark, dirty_dir, warehouse):
    feed_df = FEED.read(spark, dirty_dir)
    ingest(feed_df.filter("line_id < 200"), warehouse)
    ingest(feed_df, warehouse)
    assert_matches_sql(read_ingested_lines(warehouse), sql.INGESTED_LINES, dirty_dir)
    rejected_df = warehouse[REJECTED_LINES].read().drop("reason")
    assert_rows_equal(rejected_df.exceptAll(feed_df), [])

"""Small synthetic bank datasets for tests: accounts, logs and feed deliveries."""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenuremart.columns import PRODUCT_TYPES
from tenuremart.defaults import AS_OF
from tenuremart.sources.logs import (
    ALL_LOGS,
    CLOSED,
    CREATED,
    FEED,
    LOOKUPS,
    REOPENED,
    TRANSACTIONS,
    Source,
)

SOURCES = (*ALL_LOGS, FEED, LOOKUPS)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}

FIRST_DAY = date(2023, 12, 18)
EDGE_CASE_IDS = [None, "", " ", "A1", "a1 ", "﻿a1", "é", "é", "\U0001f600", "￮"]
EDGE_CASE_ACCOUNT_TYPES = [None, "", "UK_RETAIL", "uk_retail ", "not_applied", "zebra"]

# Use few distinct times of day so that different events often share a timestamp.
EVENT_TIMES = [
    time(0),
    time(0),
    time(9),
    time(9, 0, 0, 1),
    time(9, 30),
    time(23, 59, 59, 999999),
]


def write_sources(output_dir: Path, rows_by_source: dict[Source, list[tuple]]) -> str:
    """Write all six sources to a directory as Parquet. Omitted sources are written empty."""
    for source in SOURCES:
        schema = pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in source.types.items()}
        )
        records = [
            dict(zip(source.types, row, strict=True))
            for row in rows_by_source.get(source, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), source.path(str(output_dir))
        )
    return str(output_dir)


def generate_dirty_sources(
    seed: int, accounts: int = 60, first_day: date = FIRST_DAY
) -> dict[Source, list[tuple]]:
    """Generate random rows with nulls, ties, duplicates, late loads, future dates and key skew."""
    rng = random.Random(seed)
    num_days = (AS_OF - first_day).days
    account_ids = [f"a{i}" for i in range(accounts)] + EDGE_CASE_IDS
    user_ids = (
        [f"u{i}" for i in range(accounts // 2)] + EDGE_CASE_IDS + ["not_informed", "z"]
    )

    def random_account_id() -> str | None:
        return rng.choices(
            ["a0", "never created", rng.choice(account_ids)], weights=[15, 2, 83]
        )[0]

    def random_timestamp() -> datetime | None:
        day = first_day + timedelta(days=rng.randrange(0, num_days + 10, 3))
        return (
            None
            if rng.random() < 0.04
            else datetime.combine(day, rng.choice(EVENT_TIMES))
        )

    def random_date() -> date | None:
        return (
            None
            if rng.random() < 0.02
            else first_day + timedelta(days=rng.randrange(num_days + 3))
        )

    def random_load_date(event_time: date | None) -> date:
        event_date = date.fromordinal((event_time or first_day).toordinal())
        delay = rng.choice([0, 0, 0, 0, 1, 1, -1, 6, 7, 14, 15, 30, 31, 70])
        return min(event_date + timedelta(days=delay), AS_OF)

    def make_created_row(account_id: str | None, ts: datetime | None) -> tuple:
        account_type = rng.choice([*PRODUCT_TYPES * 5, *EDGE_CASE_ACCOUNT_TYPES])
        return account_id, rng.choice(user_ids), account_type, ts, random_load_date(ts)

    def random_count() -> int | None:
        return rng.choice([1, 1, 2, 3, 5, 8, 0, -1, None, 2**32 - 1])

    created = [
        make_created_row(key, random_timestamp())
        for key in account_ids + rng.choices(account_ids, k=accounts // 6)
    ]
    created += [
        make_created_row(row[0], row[3])
        for row in rng.choices(created, k=accounts // 3)
    ]
    rows_by_source = {
        CREATED: created,
        CLOSED: [
            (random_account_id(), ts := random_timestamp(), random_load_date(ts))
            for _ in range(accounts * 2)
        ],
        REOPENED: [
            (random_account_id(), ts := random_timestamp(), random_load_date(ts))
            for _ in range(accounts)
        ],
        TRANSACTIONS: [
            (
                ts := random_date(),
                random_account_id(),
                random_count(),
                random_load_date(ts),
            )
            for _ in range(accounts * 40)
        ],
        LOOKUPS: [
            (i, random_account_id(), random_timestamp()) for i in range(accounts * 8)
        ],
    }
    for rows in rows_by_source.values():
        rows += rng.choices(rows, k=len(rows) // 10)
    return rows_by_source | {FEED: _generate_feed_rows(rng, rows_by_source)}


def _generate_feed_rows(
    rng: random.Random, rows_by_source: dict[Source, list[tuple]]
) -> list[tuple]:
    """Serialize sampled log rows as JSON lines dated near `AS_OF`, deliberately corrupting some."""
    lines = []
    for line_id in range(300):
        log = rng.choice([*ALL_LOGS, TRANSACTIONS, TRANSACTIONS])
        fields = dict(zip(log.fields, rng.choice(rows_by_source[log]), strict=False))
        event_date = AS_OF + timedelta(days=rng.randrange(-20, 8))
        time_suffix = rng.choice(
            [" 10:00:00", "T23:30:00.5Z", "T00:15:00+01:00", " 22:00:00.25-03:30"]
        )
        fields[log.time] = str(event_date) + (
            "" if log is TRANSACTIONS else time_suffix
        )
        if rng.random() < 0.3:
            corrupt_value = rng.choice(
                [None, 7, "12", 2.5, True, [], {"date": 1}, "2024-02-30", ""]
            )
            fields[rng.choice([*fields, "channel", "Date"])] = corrupt_value
        if rng.random() < 0.05:
            del fields[rng.choice(list(fields))]
        text = json.dumps(fields)
        payload = rng.choice(
            [text] * 40 + [None, "", "[]", "{}", "null", text[:20], text + " x"]
        )
        source_table = rng.choice(
            [log.name] * 30 + [None, log.name.upper(), "account_frozen"]
        )
        lines.append(
            (line_id, source_table, payload, AS_OF + timedelta(days=rng.randint(1, 7)))
        )
    return lines


def jan(day: int, hour: int | None = None) -> date | datetime:
    """Return a January 2024 date, or a UTC datetime given `hour`. Out-of-range days roll over."""
    result = date(2024, 1, 1) + timedelta(days=day - 1)
    return result if hour is None else datetime.combine(result, time(hour), UTC)


def with_load_date(*rows: tuple) -> list[tuple]:
    """Append a `load_date` equal to the event date to each log row."""

    def get_event_date(row: tuple) -> date:
        return next(date.fromordinal(v.toordinal()) for v in row if isinstance(v, date))

    return [(*row, get_event_date(row)) for row in rows]


def make_valid_sources() -> dict[Source, list[tuple]]:
    """Build valid lifecycles for four accounts and three users, small enough to verify by hand."""
    return {
        CREATED: with_load_date(
            ("a1", "u1", "uk_retail", jan(1, 9)),
            ("a1", "u1", "uk_retail", jan(1, 9)),
            ("a2", "u1", "uk_retail_pot", jan(3, 10)),
            ("a3", "u2", None, jan(2, 8)),
            ("a4", "u3", "uk_retail_joint", jan(2, 12)),
        ),
        CLOSED: with_load_date(
            ("a2", jan(5, 18)), ("a3", jan(4, 12)), ("a4", jan(6, 9))
        ),
        REOPENED: with_load_date(
            ("a3", jan(9, 7)), ("a3", jan(9, 7)), ("a4", jan(6, 15))
        ),
        TRANSACTIONS: with_load_date(
            (jan(3), "a1", 2),
            (jan(3), "a1", 5),
            (jan(3), "a2", 1),
            (jan(4), "a3", 1),
            (jan(6), "a3", 4),
            (jan(6), "a4", 1),
            (jan(8), "a1", 0),
            (jan(8), "a9", 3),
            (jan(10), "a4", None),
            (jan(12), "a3", 2),
        ),
    }


def make_anomalous_sources() -> dict[Source, list[tuple]]:
    """Build eight accounts, each with a different invalid or edge-case lifecycle."""
    t1, t2, t3 = jan(1, 0), jan(2, 0), jan(3, 0)
    creations = [(f"b{n}", t1) for n in (1, 2, 3, 4, 7, 8)] + [("b4", t2), ("b6", t2)]
    return {
        CREATED: with_load_date(
            *[(account_id, "u", "uk_retail", ts) for account_id, ts in creations]
        ),
        CLOSED: with_load_date(
            ("b2", t1), ("b5", t1), ("b6", t1), ("b7", t2), ("b7", t3), ("b8", t3)
        ),
        REOPENED: with_load_date(("b1", t2), ("b3", t1), ("b5", t2), ("b8", t2)),
    }

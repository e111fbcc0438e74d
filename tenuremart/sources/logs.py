"""Raw source tables and their schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.columns import ACCOUNT_ID, TRANSACTION_COUNT, ACCOUNT_TYPE, USER_ID
from tenuremart.session import configure


@dataclass(frozen=True, eq=False)
class Source:
    """A raw source table. Only the declared columns are read."""

    name: str
    types: dict[str, str]

    @property
    def columns(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the file or directory `<source_dir>/<name>.parquet`. Naive timestamps are UTC."""
        return configure(spark).read.schema(self.columns).parquet(self.path(source_dir))

    def read_table(self, spark: SparkSession, database: str) -> DataFrame:
        """Read the catalog table `<database>.<name>` and cast it to the declared types."""
        df = configure(spark).table(f"{database}.{self.name}")
        return df.select(
            *[F.col(name).cast(data_type) for name, data_type in self.types.items()]
        )

    def path(self, source_dir: str) -> str:
        """Return the path of this source under `source_dir`."""
        return f"{source_dir.rstrip('/')}/{self.name}.parquet"


@dataclass(frozen=True, eq=False)
class Log(Source):
    """An append-only account log.

    `time` names the event-time column, and the `load_date` column holds the ingestion date.
    """

    time: str

    @property
    def fields(self) -> dict[str, str]:
        """The columns supplied by the upstream system, mapped to their types."""
        return {
            name: data_type
            for name, data_type in self.types.items()
            if name != "load_date"
        }


CREATED = Log(
    "account_created",
    {
        ACCOUNT_ID: "string",
        USER_ID: "string",
        ACCOUNT_TYPE: "string",
        "created_ts": "timestamp",
        "load_date": "date",
    },
    time="created_ts",
)
CLOSED = Log(
    "account_closed",
    {ACCOUNT_ID: "string", "closed_ts": "timestamp", "load_date": "date"},
    time="closed_ts",
)
REOPENED = Log(
    "account_reopened",
    {ACCOUNT_ID: "string", "reopened_ts": "timestamp", "load_date": "date"},
    time="reopened_ts",
)
TRANSACTIONS = Log(
    "account_transactions",
    {
        "date": "date",
        ACCOUNT_ID: "string",
        TRANSACTION_COUNT: "bigint",
        "load_date": "date",
    },
    time="date",
)
FEED = Source(
    "source_feed",
    {
        "line_id": "bigint",
        "source_table": "string",
        "payload": "string",
        "load_date": "date",
    },
)
LOOKUPS = Source(
    "account_lookups",
    {"lookup_id": "bigint", ACCOUNT_ID: "string", "lookup_ts": "timestamp"},
)

LIFECYCLE_LOGS = {"created": CREATED, "closed": CLOSED, "reopened": REOPENED}
ALL_LOGS = (CREATED, CLOSED, REOPENED, TRANSACTIONS)


class AccountLogs:
    """The four account logs, loaded lazily and indexed as `logs[CREATED]`."""

    def __init__(self, read_log: Callable[[Log], DataFrame]):
        self._open = cache(read_log)

    @classmethod
    def at(cls, spark: SparkSession, source_dir: str) -> AccountLogs:
        """Read the logs from a directory of Parquet sources."""
        return cls(lambda log: log.read(spark, source_dir))

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> AccountLogs:
        """Read the logs from a catalog database."""
        return cls(lambda log: log.read_table(spark, database))

    def __getitem__(self, log: Log) -> DataFrame:
        return self._open(log)

    def loaded_by(self, day: date) -> AccountLogs:
        """Filter the logs to rows loaded on or before `day`."""
        return AccountLogs(lambda log: self[log].filter(F.col("load_date") <= day))

    def loaded_after(self, day: date) -> AccountLogs:
        """Filter the logs to rows loaded after `day`, regardless of event time."""
        return AccountLogs(lambda log: self[log].filter(F.col("load_date") > day))

    def known_before(self, day: date) -> AccountLogs:
        """Filter the logs to rows whose event time and load date are both before `day`."""
        return AccountLogs(
            lambda log: self[log].filter(
                (F.col("load_date") < day) & (F.col(log.time) < day)
            )
        )

"""Relation definitions: schema, key, partitioning and descriptions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenuremart.functions.dates import date_literal, trunc_to_month

Partition = date | int | None


@dataclass(frozen=True)
class DatePartitioning:
    """Daily or monthly partitioning on a column. Nulls go to a separate partition."""

    column: str
    grain: Literal["day", "month"] = "day"
    parse = date.fromisoformat

    @property
    def name(self) -> str:
        """The partition column name."""
        return self.column if self.grain == "day" else f"{self.column}_month"

    def of_rows(self) -> Column:
        """Return the partition expression. Months are clamped to Python's date range."""
        if self.grain == "day":
            return F.col(self.column)
        month = trunc_to_month(self.column)
        lower = date_literal(date.min)
        upper = date_literal(self.of_day(date.max))
        return F.when(month < lower, lower).when(month > upper, upper).otherwise(month)

    def of_day(self, day: date) -> date:
        """Return the partition value for `day`."""
        return day if self.grain == "day" else day.replace(day=1)


@dataclass(frozen=True)
class HashPartitioning:
    """Partitioning by hash bucket of a key, for tables that are looked up by that key."""

    column: str
    count: int = 32
    grain = "bucket"
    parse = int

    @property
    def name(self) -> str:
        """The partition column name."""
        return f"bucket_of_{self.count}"

    def of_rows(self) -> Column:
        """Return the hash bucket expression."""
        return F.pmod(F.xxhash64(self.column), F.lit(self.count)).cast("int")


@dataclass(frozen=True)
class SinglePartition:
    """A single partition for all rows, so the table can still use dynamic partition overwrite."""

    column = None
    grain = "whole"
    name = "part"
    parse = int

    def of_rows(self) -> Column:
        """Return a constant partition expression."""
        return F.lit(0)


@dataclass(frozen=True, eq=False)
class Relation:
    """A named table or view in one layer of the warehouse.

    `columns` and `audit_columns` are DDL strings. Audit columns are stored for use by the jobs
    that maintain the table, but are not exposed in the catalog.
    """

    layer: str
    name: str
    description: str
    columns: str
    key: tuple[str, ...] = ()
    partitioning: DatePartitioning | HashPartitioning | SinglePartition = (
        SinglePartition()
    )
    cluster_by: tuple[str, ...] = ()
    audit_columns: str = ""
    stored_as: Literal["table", "incremental", "view"] = "table"
    column_descriptions: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_daily(self) -> bool:
        """Whether the relation is partitioned directly by one of its date columns."""
        return self.partitioning.grain == "day"

    @property
    def is_daily_by_key(self) -> bool:
        """Whether the grain is one row per day and `cluster_by` key, so keys repeat across days."""
        daily_key = (self.partitioning.column, *self.cluster_by)
        return self.is_daily and bool(self.cluster_by) and self.key == daily_key

    def lies_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        partition_value = F.coalesce(
            self.partitioning.of_rows().cast("string"), F.lit(str(None))
        )
        return partition_value.isin(sorted(map(str, partitions)))

    @cached_property
    def schema(self) -> StructType:
        """The public schema, with column descriptions as comments."""
        return self._described(self.columns)

    @cached_property
    def stored_schema(self) -> StructType:
        """The storage schema, including audit columns."""
        return self._described(
            ", ".join(filter(None, [self.columns, self.audit_columns]))
        )

    def _described(self, ddl: str) -> StructType:
        schema = StructType.fromDDL(ddl)
        for column in schema:
            if column.name in self.column_descriptions:
                column.metadata = {"comment": self.column_descriptions[column.name]}
        return schema

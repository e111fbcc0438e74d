"""Helpers for comparing DataFrames with expected rows and DuckDB reference queries."""

from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.bank import SOURCES

UTC_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
CORPUS_TABLES = ("documents", "embeddings")


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert rows match in any order, including duplicates, with floats to 9 significant digits."""

    def count_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in rows
        )

    actual_counts = count_rows(collect_rows(actual))
    expected_counts = count_rows(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the sources registered as views."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for source in SOURCES:
            conn.sql(f"CREATE VIEW {source.name} AS FROM '{source.path(source_dir)}'")
        for name in CORPUS_TABLES:
            if (path := Path(source_dir, f"{name}.parquet")).exists():
                conn.sql(f"CREATE VIEW {name} AS FROM '{path}'")
        table = conn.sql(statement).to_arrow_table()
    types = {
        f.name: UTC_TIMESTAMP_TYPE if pa.types.is_timestamp(f.type) else f.type
        for f in table.schema
    }
    return table.cast(pa.schema(types))


def assert_matches_sql(df: DataFrame, statement: str, source_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(statement, source_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))


def parametrize_queries(statements: dict[Callable, str]):
    """Parametrize a test over each `query` and its reference SQL `statement`."""
    names = [query.__name__ for query in statements]
    return pytest.mark.parametrize("query, statement", statements.items(), ids=names)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Helpers for building small synthetic corpora and checking test results."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tenuremart.session import create_small_dataframe

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "text_hash",
    "fields",
    "lines",
    "bucket",
    "member",
    "found_doc_id",
    "start",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text) pairs."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as the value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_columns_preserved(rows: list[Row]) -> None:
    """Assert that `CONFLICTING_COLUMNS` are unchanged and all column names are unique."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert len(rows[0].asDict()) == len(rows[0])


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate random words that are unlikely to form duplicate phrases."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}

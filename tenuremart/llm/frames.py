"""DataFrame helpers to key documents, index rows and join results without column name collisions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.llm.runtime import Store
from tenuremart.session import create_small_dataframe

# The text hash distinguishes rows with duplicate or null ids.
DOC_KEY = ("doc_id", "text_hash")

# `monotonically_increasing_id` stores the row number in the low bits and the partition id above.
ROW_BITS = 33


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text` of each document."""
    return docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `results`, which has one row per `DOC_KEY`, and add its non-key columns.

    Texts are hashed before the join, so they are shuffled only if they are used downstream.
    """
    doc_hash_col = unique_column_name(docs, "text_hash")
    result_id_col, result_hash_col = (
        unique_column_name(docs, f"found_{name}") for name in DOC_KEY
    )
    value_cols = [name for name in results.columns if name not in DOC_KEY]
    docs = docs.drop(*value_cols).withColumn(doc_hash_col, F.hash("text"))
    results = results.withColumnsRenamed(
        {"doc_id": result_id_col, "text_hash": result_hash_col}
    )
    condition = F.col("doc_id").eqNullSafe(F.col(result_id_col)) & (
        F.col(doc_hash_col) == F.col(result_hash_col)
    )
    return docs.join(results, condition, how).drop(
        doc_hash_col, result_id_col, result_hash_col
    )


def hint_hash_join(results: DataFrame) -> DataFrame:
    """Hint the narrow side as the hash join's build side, so the texts stream without a sort."""
    return results.hint("shuffle_hash")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_sparse_rank(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a non-consecutive rank that increases with `order_by`, using a distributed sort.

    The sort key must be unique, so that a retried task assigns each row the same rank.
    """
    return df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())


def add_row_index(
    df: DataFrame, order_by: Sequence[str], name: str, store: Store
) -> DataFrame:
    """Add a gapless, zero-based `add_sparse_rank`. Collects and broadcasts a count per partition."""
    partition_col = unique_column_name(df, "partition")
    df = store(add_sparse_rank(df, order_by, name)).withColumn(
        partition_col, F.shiftright(name, ROW_BITS)
    )
    counts = sorted(df.groupBy(partition_col).count().collect())
    starts = accumulate((count for _, count in counts), initial=0)
    gaps = [
        (part_id, (part_id << ROW_BITS) - start)
        for (part_id, _), start in zip(counts, starts)
    ]
    gaps = create_small_dataframe(
        df.sparkSession, gaps, f"{partition_col} long, {partition_col}_gap long"
    )
    df = df.join(F.broadcast(gaps), partition_col)
    return df.withColumn(name, F.col(name) - F.col(f"{partition_col}_gap")).drop(
        *gaps.columns
    )

"""Operators that parallelize work whose output is far larger than its input.

Adaptive query execution sizes tasks by input bytes, so it would leave such work in a single task.
These operators set an explicit partition count instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.operators.rows import union_all
from tenuremart.session import materialize

BLOCK_ROWS = 256
CHUNK_ROWS = 4096


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Inner join two DataFrames, salting keys with many rows on both sides over a grid of blocks.

    `key_counts` has the key and its approximate left and right row counts, in that order.
    """
    hot_keys = key_counts.toDF(key, "_left", "_right").filter(
        (F.least("_left", "_right") > 1)
        & (F.col("_left") * F.col("_right") > BLOCK_ROWS**2)
    )
    if hot_keys.isEmpty():
        return left.join(right, key)
    hot_keys = materialize(hot_keys, "heavy-keys")

    def num_blocks(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / BLOCK_ROWS)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), num_blocks(salt_col))
        salted = df.join(hot_keys, key).withColumn(salt_col, salt)
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_blocks(replica_col) - 1))
        )
        return _repartition_across_tasks(replicated, key, "_left", "_right")

    unsalted_join = left.join(hot_keys, key, "left_anti").join(right, key)
    join_keys = [key, "_left", "_right"]
    salted_join = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    )
    return union_all([unsalted_join, salted_join.drop("_left", "_right")])


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be positive."""
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(CHUNK_ROWS))
    chunks = _repartition_across_tasks(
        df.withColumn("_first", F.explode(chunk_starts)), *df.columns, "_first"
    )
    copy_indices = F.sequence(
        "_first", F.least(count_col, F.col("_first") + CHUNK_ROWS - 1)
    )
    return chunks.withColumn("_copy", F.explode(copy_indices)).drop(
        count_col, "_first", "_copy"
    )


def _repartition_across_tasks(df: DataFrame, *columns: str) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)

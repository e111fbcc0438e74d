"""Spark session configuration, shared scratch storage and execution helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenuremart.sources.files import HadoopFileSystem

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16

# Hashed ids dominate most files. Snappy cannot compress them; prefix encoding and zstd halve them.
# Above level 1, zstd encodes short coincidental matches, which costs more than it saves.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


def create_session_builder(app_name: str) -> SparkSession.Builder:
    """Create a session builder with tuning that can only be set at startup. Using it is optional.

    The jobs repeatedly run the same few hundred plans, so generated code is cached and shared.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def configure(spark: SparkSession) -> SparkSession:
    """Set the two configs required for correctness, and apply tuning defaults where unset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Spark 4.1 can plan a union of co-partitioned joins as if it preserved their partitioning, then
    # execute it as a plain concatenation. A downstream aggregate would see keys split across tasks.
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    tuning_defaults = {
        # Split skewed join partitions even if that adds a shuffle for the next operator.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Prefer shuffled hash join to sort-merge join when every partition is within this size.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        # Let identical stages of different plans share a codegen cache entry.
        "spark.sql.codegen.useIdInClassName": "false",
        # Let a task write a few months of daily partitions concurrently instead of sorting by day.
        "spark.sql.maxConcurrentOutputFileWriters": "128",
    }
    if _is_local_mode(spark):
        # The defaults (200 shuffle partitions, one listing task per directory) suit a cluster.
        cores = spark.sparkContext.defaultParallelism
        tuning_defaults["spark.sql.shuffle.partitions"] = str(2 * cores)
        tuning_defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
            str(cores)
        )
        # Writing many small partitions has per-file overhead, so use all cores even on small data.
        tuning_defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
    for name, value in tuning_defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that `spark.checkpoint.dir` names."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared scratch storage, and delete it on exit."""
    fs = HadoopFileSystem(spark, _get_scratch_root(spark))
    folder = fs.new_folder(_get_scratch_root(spark))
    try:
        yield folder
    finally:
        fs.discard(folder)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    The copy survives executor loss, truncates the lineage and gives the planner an accurate size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy on exit so long-running jobs do not leak files."""
    with scratch_folder(rows.sparkSession) as folder:
        rows.write.mode("append").option("compression", "zstd").parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost cache blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid running Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tenuremart-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"

"""Session helpers for the corpus operators: Python worker setup and scratch tables."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from importlib.resources import files as package_files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from tenuremart.session import configure, new_scratch_path, scratch_folder
from tenuremart.sources.files import HadoopFileSystem

Store = Callable[[DataFrame], DataFrame]

WORKER_ARCHIVE_NAME = "tenuremart-workers.zip"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless already set."""
    configure(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")
    if not any(
        path.endswith(WORKER_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, package_files("tenuremart"), "tenuremart")
        path = f"{new_scratch_path(spark, 'code')}/{WORKER_ARCHIVE_NAME}"
        HadoopFileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints a DataFrame to shared storage and reads it back.

    The resulting tables survive executor loss, so their upstream shuffle files are cleaned up as
    soon as the write completes. The tables are deleted when the context exits.
    """
    configure(spark)
    with ExitStack() as stack:

        def store(df: DataFrame) -> DataFrame:
            folder = stack.enter_context(scratch_folder(spark))
            df.write.mode("append").option("compression", "zstd").parquet(folder)
            return spark.read.schema(df.schema).parquet(folder)

        stack.callback(
            spark.conf.set, SHUFFLE_CLEANUP_CONF, spark.conf.get(SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        yield store


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())

"""Run streaming jobs on a landing directory and replay stored sources through them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenuremart.functions.dates import is_between
from tenuremart.operators.rows import union_all
from tenuremart.session import run_concurrently, new_scratch_path
from tenuremart.sources.logs import Source
from tenuremart.sources.tables import Warehouse

# Limit the micro-batch size so that a backlog is processed and committed incrementally.
MAX_BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class StreamJob:
    """A Structured Streaming job definition.

    sources: the input sources to read as streams.
    prepare: combines the source streams into one using stateless transformations.
    absorb: writes a micro-batch to the warehouse, given its batch ID. Must be idempotent.
    result: reads the job's output.
    """

    name: str
    sources: Sequence[Source]
    prepare: Callable[[Mapping[Source, DataFrame]], DataFrame]
    absorb: Callable[[Warehouse, DataFrame, int], None]
    result: Callable[[Warehouse], DataFrame]

    def start(
        self,
        landing_dir: str,
        warehouse: Warehouse,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Stream files from `<landing_dir>/<source>.parquet/`, resuming from the checkpoint.

        With a trigger interval such as '5 minutes', the job runs until stopped. Without one, it
        processes all available files and terminates.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The batch belongs to the stream's own SparkSession, so read the tables with it too.
            batch_warehouse = Warehouse(
                batch_df.sparkSession, warehouse.root, warehouse.on_write
            )
            self.absorb(batch_warehouse, batch_df, batch_id)

        streams = {
            source: _read_source_stream(warehouse.spark, source, landing_dir)
            for source in self.sources
        }
        return (
            self.prepare(streams)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/progress/{self.name}")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self, landing_dir: str, warehouse: Warehouse) -> None:
        """Process all files that have arrived since the last run, then stop."""
        query = self.start(landing_dir, warehouse)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay(
    job: StreamJob, source_dir: str, warehouse: Warehouse, deliveries: int = 3
) -> DataFrame:
    """Replay stored sources through a job in load date order and return its result.

    The load dates are split into `deliveries` consecutive ranges. The job stops after each
    range and resumes for the next using only its persisted state.
    """
    spark = warehouse.spark
    landing_dir = new_scratch_path(spark, "landing")
    source_dfs = {source: source.read(spark, source_dir) for source in job.sources}
    load_dates = union_all(df.select("load_date") for df in source_dfs.values())
    min_date, max_date = load_dates.agg(F.min("load_date"), F.max("load_date")).first()
    cutoffs = [
        min_date + (max_date - min_date) * n // deliveries
        for n in range(1, deliveries)
        if min_date
    ]

    def write_delivery(
        source: Source, start_exclusive: date | None, end_inclusive: date | None
    ) -> None:
        in_range = is_between(
            "load_date",
            start_exclusive and start_exclusive + timedelta(days=1),
            end_inclusive,
        )
        delivery_df = source_dfs[source].filter(in_range)
        delivery_df.write.mode("append").option("compression", "zstd").parquet(
            source.path(landing_dir)
        )

    for bounds in pairwise([None, *cutoffs, None]):
        run_concurrently(
            spark, [partial(write_delivery, source, *bounds) for source in job.sources]
        )
        job.catch_up(landing_dir, warehouse)
    return job.result(warehouse)


def _read_source_stream(
    spark: SparkSession, source: Source, landing_dir: str
) -> DataFrame:
    return (
        spark.readStream.schema(source.columns)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .parquet(source.path(landing_dir))
    )

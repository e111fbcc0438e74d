"""Parquet tables that support replace, append, upsert and merge.

All data is written with Spark's built-in writer, which commits partitions only after every task
succeeds, so a failed write leaves the existing data readable. However, the commit is not atomic
across partitions, and a merge rewrites existing rows that have no other copy. A merge therefore
writes the new partition contents to a staging directory first. If a run is interrupted after
staging, the next write to the table completes the commit. Each table supports one writer at a time.
"""

import hashlib
import json
import secrets
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenuremart.functions.dates import is_between, trunc_to_month
from tenuremart.operators.rows import (
    find_differing_rows,
    join_skewed,
    union_all,
    anti_join_null_safe,
)
from tenuremart.session import (
    COMPACT_PARQUET_OPTIONS,
    cached,
    run_concurrently,
    configure,
    new_scratch_path,
    create_small_dataframe,
)
from tenuremart.sources.files import HadoopFileSystem
from tenuremart.sources.relation import Partition, Relation

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
DESCRIPTION_FILE = "_description.json"
MARKERS_FILE = "_marks.json"
PUBLISHED_NAMES_FILE = "_published_as"

# Limits the plan size of a grouped file read. Above this, a union branch runs as multiple tasks.
MAX_READ_BRANCHES = 256

# A task writing many daily partitions concurrently buffers a row group and a page for each one.
# With pages of 256 KB or less, zstd would encode short coincidental matches in hashed IDs at any
# compression level.
SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size": str(512 * 2**10),
    "parquet.dictionary.page.size": str(64 * 2**10),
}


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per layer, indexed as `warehouse[relation]`.

    The `on_write` hook receives each DataFrame just before it is written to a table and returns
    the DataFrame to write. Recovery tests use it to interrupt a run or inject a write failure.
    """

    spark: SparkSession
    root: str
    on_write: Callable[[Relation, DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, relation: Relation) -> "Table":
        return Table(self, relation)


class Table:
    """The Parquet table that stores a relation."""

    def __init__(self, warehouse: Warehouse, relation: Relation):
        self.spark = warehouse.spark
        self.relation = relation
        self.path = f"{warehouse.root}/{relation.layer}/{relation.name}"
        self._layout = relation.partitioning
        self._staging = f"{warehouse.root}/staging/{relation.layer}/{relation.name}"
        self._on_write = warehouse.on_write
        self._files = HadoopFileSystem(self.spark, self.path)

    def exists(self) -> bool:
        """Return whether the initial write completed. The description file is written last."""
        return self._files.exists(f"{self.path}/{DESCRIPTION_FILE}")

    def require(self) -> "Table":
        """The table itself, or an error if it has not been built."""
        if not self.exists():
            raise FileNotFoundError(
                f"{self.relation.name} has not been built at {self.path}."
            )
        return self

    def description(self) -> dict:
        """Read the table and column descriptions from the sidecar file."""
        return json.loads(self._files.read_text(f"{self.path}/{DESCRIPTION_FILE}"))

    def marks(self) -> dict[str, str]:
        """Return the progress markers last saved by `set_marks`. `replace` clears them."""
        return json.loads(self._note(MARKERS_FILE) or "{}")

    def set_marks(self, markers: Mapping[str, str]) -> None:
        """Save progress markers for the job that maintains the table."""
        self._files.write_text(f"{self.path}/{MARKERS_FILE}", json.dumps(markers))

    def version(self) -> str:
        """Return a hash of the data file names, which changes whenever rows are written."""
        return hashlib.sha256(
            " ".join(sorted(self.require()._data_files())).encode()
        ).hexdigest()

    def keep_published(self, name: str) -> None:
        """Refresh the catalog table `name` now and after every subsequent write."""
        names = {name, *self._note(PUBLISHED_NAMES_FILE).split()}
        self._files.write_text(
            f"{self.path}/{PUBLISHED_NAMES_FILE}", "\n".join(sorted(names))
        )
        self._update_catalog()

    def partitions(self) -> set[Partition]:
        """Return the existing partition values, using only the directory names."""
        prefix = f"{self._layout.name}="
        names = [
            name for name in self._files.names_in(self.path) if name.startswith(prefix)
        ]
        values = [name.removeprefix(prefix) for name in names]
        return {
            None if value == NULL_PARTITION_NAME else self._layout.parse(value)
            for value in values
        }

    def partitions_between(
        self, start: date | None, end: date | None = None
    ) -> set[date]:
        """Return the existing partitions that overlap `start` to `end`, inclusive."""
        start, end = self._layout.of_day(start or date.min), end or date.max
        return {
            day for day in self.partitions() if day is not None and start <= day <= end
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of `rows`: at most one per bucket or day."""
        return {
            row[0] for row in rows.select(self._layout.of_rows()).distinct().collect()
        }

    def outermost_partition(self, *, latest: bool) -> date | None:
        """Return the earliest or latest non-empty partition without a full table scan."""
        candidates = sorted(self.require().partitions() - {None}, reverse=latest)
        return next(
            (day for day in candidates if not self._scan_partitions([day]).isEmpty()),
            None,
        )

    def read(self) -> DataFrame:
        """Read the full table, including audit columns."""
        return self.require()._scan([self.path])

    def read_between(self, start: date | None, end: date | None = None) -> DataFrame:
        """Read rows dated `start` to `end`, without listing files in other partitions."""
        df = self._scan_partitions(self.require().partitions_between(start, end))
        return df.filter(is_between(self._layout.column, start, end))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, treating missing ones as empty."""
        return self._scan_partitions(self.partitions().intersection(partitions))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read rows matching `keys`, pruning partitions where possible. Keys must be distinct."""
        existing_df = self.read_partitions(self._partitions_for(keys))
        return join_skewed(existing_df, keys, keys.columns, "left_semi")

    def create(self) -> "Table":
        """Recover any interrupted write and create an empty table if none exists."""
        self.recover()
        self._describe()
        return self

    def replace(self, rows: DataFrame, *, arranged: bool = False) -> "Table":
        """Overwrite the whole table with `rows`, which must not be derived from it.

        Existing data is kept until the new data is fully written. Set `arranged` if each task
        already holds only a few partitions, to write the rows without rebalancing or sorting.
        """
        self.recover()
        if not self.exists():
            self._write(
                rows, "overwrite", arranged=arranged, partitionOverwriteMode="static"
            )
            return self
        self.set_marks({})
        old_files = self._data_files()
        self._write(
            rows, "overwrite", arranged=arranged, partitionOverwriteMode="dynamic"
        )
        self._empty({file.partition("/")[0] for file in old_files & self._data_files()})
        return self

    def append(self, rows: DataFrame, *, arranged: bool = False) -> None:
        """Append rows as new files without deduplicating. See `replace` for `arranged`."""
        self.recover()
        # A random attempt ID keeps the commit from picking up files left by a killed run.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(30) + 1)
        }
        self._write(rows, "append", arranged=arranged, **attempt_options)

    def append_new(self, batch_df: DataFrame, among: str = "true") -> set[Partition]:
        """Append rows whose key is not yet in the table, and return the batch's partitions.

        The batch must have one row per key. `among` is a SQL predicate that limits which existing
        rows are checked for duplicates.
        """
        self.recover()
        with cached(batch_df):
            affected = self.partitions_of(batch_df)
            existing_df = self.read_partitions(affected).filter(among)
            self.append(anti_join_null_safe(batch_df, existing_df, self.relation.key))
        return affected

    def upsert(self, batch_df: DataFrame) -> None:
        """Replace existing rows that match the batch by key, and insert rows with new keys."""

        def apply_upsert(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            return anti_join_null_safe(
                existing_df, batch_df, self.relation.key
            ).unionByName(batch_df)

        self.merge(self._conform(batch_df), apply_upsert)

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[Partition]:
        """Rewrite the batch's partitions with `merge_fn(existing_df, batch_df)`.

        `merge_fn` may update and insert rows but must preserve every key. Returns the affected
        partitions.
        """
        self.recover()
        with cached(batch_df):
            affected = self.partitions_of(batch_df)
            self.rewrite(
                affected,
                merge_fn(self.read_partitions(affected), batch_df),
                may_empty=False,
            )
        return affected

    def replace_between(
        self,
        rows: DataFrame,
        start: date,
        end: date | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the dates `start` to `end` with `rows`, clearing dates with no new rows."""
        self.recover()
        in_range = is_between(self._layout.column, start, end)
        with cached(self._conform(rows).filter(in_range)) as rows:
            affected = self.partitions_between(start, end) | self.partitions_of(rows)
            retained_df = self.read_partitions(affected).filter(~in_range)
            self.rewrite(affected, retained_df.union(rows), arranged=arranged)

    def replace_partitions(
        self, partitions: Collection[Partition], rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with `rows`, skipping unchanged partitions."""
        self.create()
        existing_df = self.read_partitions(partitions)
        keys = self.relation.cluster_by if self.relation.is_daily_by_key else ()
        with cached(self._conform(rows)) as rows:
            affected = self.partitions_of(find_differing_rows(existing_df, rows, keys))
            if affected:
                self.rewrite(affected, rows.filter(self.relation.lies_in(affected)))

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Replace all rows for the given keys, such as account IDs, with `rows`.

        `keys` must be distinct and non-null. If `partitions` is given, existing rows in other
        partitions are retained. Unchanged partitions are not rewritten.
        """
        self.create()
        existing_df = self.read_partitions(
            self._partitions_for(keys) if partitions is None else partitions
        )
        with cached(self._conform(rows)) as rows:
            matched_df = join_skewed(existing_df, keys, keys.columns, "left_semi")
            if affected := self.partitions_of(find_differing_rows(matched_df, rows)):
                retained_df = join_skewed(
                    self.read_partitions(affected), keys, keys.columns, "left_anti"
                )
                self.rewrite(
                    affected,
                    union_all(
                        [retained_df, rows.filter(self.relation.lies_in(affected))]
                    ),
                )

    def rewrite(
        self,
        partitions: set[Partition],
        rows: DataFrame,
        *,
        may_empty: bool = True,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given partitions with `rows`.

        `rows` may be derived from this table, provided it was read after calling `recover`.
        """
        overwritten = partitions & self.partitions()
        if not overwritten:
            self._write(
                rows, "overwrite", arranged=arranged, partitionOverwriteMode="dynamic"
            )
            return
        staging_dir = self._files.new_folder(self._staging)
        self._conform(rows).write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            f"{staging_dir}/rows"
        )
        emptied = (
            overwritten - self.partitions_of(self._staged(staging_dir))
            if may_empty
            else ()
        )
        self._files.write_text(
            f"{staging_dir}/emptied", "\n".join(map(self._folder, emptied))
        )
        self._files.write_text(f"{staging_dir}/ready", "")
        self._apply(staging_dir, arranged)
        self._files.discard(staging_dir, marker="ready")

    def recover(self) -> None:
        """Complete any write that was interrupted after staging its data."""
        for name in self._files.names_in(self._staging):
            staging_dir = f"{self._staging}/{name}"
            markers = self._files.names_in(staging_dir)
            if "ready" in markers and "applied" not in markers:
                self._apply(staging_dir)
                self._files.write_text(f"{staging_dir}/applied", "")

    def _apply(self, staging_dir: str, arranged: bool = False) -> None:
        """Overwrite the target partitions with the staged data. This operation is idempotent."""
        df = (
            _group_files_by_writer_task(self._staged(staging_dir))
            if arranged
            else self._staged(staging_dir)
        )
        self._write(
            df, "overwrite", arranged=arranged, partitionOverwriteMode="dynamic"
        )
        self._empty(self._files.read_text(f"{staging_dir}/emptied").splitlines())

    def _empty(self, directories: Collection[str]) -> None:
        def truncate_partition(directory: str) -> None:
            empty_df = self._scan([]).drop(self._layout.name)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{directory}")

        if directories:
            run_concurrently(
                self.spark,
                [partial(truncate_partition, directory) for directory in directories],
            )
            self._update_catalog()

    def _write(
        self, rows: DataFrame, mode: str, *, arranged: bool = False, **options: str
    ) -> None:
        rows = self._conform(rows)
        partition_col = self._layout.name
        rows = rows.withColumn(partition_col, self._layout.of_rows())
        options |= COMPACT_PARQUET_OPTIONS
        if arranged:
            options |= SMALL_BUFFER_OPTIONS
        else:
            rows = self._rebalanced(rows).sortWithinPartitions(
                partition_col, *self.relation.cluster_by
            )
        if self._on_write:
            rows = self._on_write(self.relation, rows)
        rows.write.mode(mode).options(**options).partitionBy(partition_col).parquet(
            self.path
        )
        self._describe()
        self._update_catalog()

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so small partitions produce one file and skewed ones are split across tasks."""
        if self.relation.is_daily_by_key:
            # Keep each key's daily rows adjacent so shuffle compression sends its ID once per month.
            rows = rows.withColumn("_month", trunc_to_month(self._layout.column))
            return rows.hint("rebalance", "_month").drop("_month")
        return (
            rows
            if self._layout.grain == "whole"
            else rows.hint("rebalance", self._layout.name)
        )

    def _describe(self) -> None:
        if not self.exists():
            comments = {
                field.name: field.metadata.get("comment")
                for field in self.relation.schema
            }
            metadata = {"description": self.relation.description, "columns": comments}
            self._files.write_text(
                f"{self.path}/{DESCRIPTION_FILE}", json.dumps(metadata)
            )

    def _update_catalog(self) -> None:
        for name in filter(
            self.spark.catalog.tableExists, self._note(PUBLISHED_NAMES_FILE).split()
        ):
            if self.relation.is_daily:
                self.spark.catalog.recoverPartitions(name)
            self.spark.catalog.refreshTable(name)

    def _note(self, file_name: str) -> str:
        path = f"{self.path}/{file_name}"
        return self._files.read_text(path) if self._files.exists(path) else ""

    def _data_files(self) -> set[str]:
        """List data files as `<partition dir>/<name>`. Every write generates new file names."""
        return {
            "/".join(path.split("/")[-2:])
            for path in self._scan([self.path]).inputFiles()
        }

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = self.relation.stored_schema
        return rows.select(*schema.names).to(schema)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self.relation.stored_schema
        if not paths:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*paths)
        return (
            _group_files_by_writer_task(df) if self.relation.is_daily_by_key else df
        ).select(*schema.names)

    def _scan_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        return self._scan(
            [f"{self.path}/{self._folder(partition)}" for partition in partitions]
        )

    def _staged(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.relation.stored_schema).parquet(
            f"{staging_dir}/rows"
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self._layout.name}={NULL_PARTITION_NAME if partition is None else partition}"

    def _partitions_for(self, keys: DataFrame) -> set[Partition]:
        has_partition_key = self._layout.column in keys.columns
        return self.partitions_of(keys) if has_partition_key else self.partitions()


def _group_files_by_writer_task(df: DataFrame) -> DataFrame:
    """Read each writer task's files in a single task. They share a name across daily partitions.

    These files hold a full month of rows for a subset of keys, so partial aggregation can reduce
    them before the shuffle. By default, Spark assigns files to tasks by size, and a task rarely
    sees the same key twice.
    """
    names = sorted({path.rpartition("/")[2] for path in df.inputFiles()})
    if len(names) < 2:
        return df
    groups = filter(
        None, (names[i::MAX_READ_BRANCHES] for i in range(MAX_READ_BRANCHES))
    )
    file_name = F.col("_metadata.file_name")
    return union_all(
        df.filter(file_name.isin(group)).coalesce(len(group)) for group in groups
    )

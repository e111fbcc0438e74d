"""Tests for warehouse tables: write semantics, partition rewrites and crash recovery."""

import os
import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenuremart.session import materialized, new_scratch_path, create_small_dataframe
from tenuremart.sources.catalog import Catalog
from tenuremart.sources.files import HadoopFileSystem
from tenuremart.sources.relation import (
    HashPartitioning,
    DatePartitioning,
    Relation,
    SinglePartition,
)
from tenuremart.sources.tables import NULL_PARTITION_NAME, Warehouse
from tests.bank import jan
from tests.compare import assert_rows_equal
from tests.files import (
    SimulatedCrash,
    list_data_files,
    get_rewritten_partitions,
    make_crash_hook,
)

DAILY_RELATION = Relation(
    "layer",
    "readings",
    "Each key's reading.",
    "day date, key string, value bigint",
    key=("day", "key"),
    partitioning=DatePartitioning("day"),
    cluster_by=("key",),
    column_descriptions={"day": "When.", "key": "Who's reading.", "value": "How much."},
)
MONTHLY_RELATION = replace(
    DAILY_RELATION, partitioning=DatePartitioning("day", "month")
)
UNPARTITIONED_RELATION = replace(DAILY_RELATION, partitioning=SinglePartition())
BUCKETED_RELATION = replace(DAILY_RELATION, partitioning=HashPartitioning("key", 8))
RELATIONS_BY_GRAIN = {
    relation.partitioning.grain: relation
    for relation in (
        DAILY_RELATION,
        MONTHLY_RELATION,
        UNPARTITIONED_RELATION,
        BUCKETED_RELATION,
    )
}
ROWS = [
    (jan(1), "a", 1),
    (jan(2), "a", 2),
    (jan(2), None, 3),
    (jan(40), "b", 4),
    (None, "a", 5),
]


@pytest.fixture
def frame(spark):
    return lambda rows: create_small_dataframe(spark, rows, DAILY_RELATION.columns)


@pytest.fixture
def table(warehouse, frame):
    return warehouse[DAILY_RELATION].replace(frame(ROWS))


def test_replace_overwrites_all_existing_rows(table, frame):
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(table.replace(frame(ROWS[:1])).read(), ROWS[:1])
    assert_rows_equal(table.replace(frame([])).read(), [])


@pytest.mark.parametrize(
    "relation", RELATIONS_BY_GRAIN.values(), ids=RELATIONS_BY_GRAIN
)
def test_failed_replace_preserves_rows_and_later_writes_are_visible(
    warehouse, frame, relation
):
    table = warehouse[relation].replace(frame(ROWS))
    catalog = Catalog(warehouse)
    catalog.publish_table(relation)

    def assert_visible_rows(expected):
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(
            catalog.read(relation).select(*relation.schema.names), expected
        )
        assert len(catalog.read(relation).columns) == 3

    def inject_task_failure(_, df):
        return df.filter(
            F.assert_true(F.monotonically_increasing_id() < 0, "broken").isNull()
        )

    with pytest.raises(Exception, match="broken"):
        replace(warehouse, on_write=inject_task_failure)[relation].replace(
            frame(ROWS[:2])
        )
    assert_visible_rows(ROWS)
    table.upsert(frame([(jan(70), "c", 6)]))
    assert_visible_rows([*ROWS, (jan(70), "c", 6)])
    table.replace(frame(ROWS[:1]))
    assert_visible_rows(ROWS[:1])


def test_republish_preserves_unchanged_catalog_entry(spark, warehouse, table):
    catalog = Catalog(warehouse)
    catalog.publish_table(DAILY_RELATION)
    spark.sql(
        f"ALTER TABLE {catalog.name_of(DAILY_RELATION)} SET TBLPROPERTIES (steward 'someone')"
    )
    catalog.publish_table(DAILY_RELATION)
    steward_df = spark.sql(
        f"SHOW TBLPROPERTIES {catalog.name_of(DAILY_RELATION)} (steward)"
    )
    assert steward_df.first().value == "someone"
    catalog.publish_table(replace(DAILY_RELATION, description="Reworded."))
    assert (
        spark.catalog.getTable(catalog.name_of(DAILY_RELATION)).description
        == "Reworded."
    )


def test_files_are_sorted_by_cluster_key(warehouse, frame):
    table = warehouse[DAILY_RELATION].replace(
        frame([(jan(n % 3), str(n * 37 % 101), n) for n in range(99)])
    )
    files = list(Path(table.path).glob("*/*.parquet"))
    assert len(files) == 3
    for file in files:
        keys = pq.ParquetFile(file).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse[DAILY_RELATION].read()


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(table, frame):
    files_before = list_data_files(table)
    batch = [(jan(2), None, 30), (jan(3), "c", 6), (None, "a", 50)]
    table.upsert(frame(batch))
    assert_rows_equal(table.read(), [ROWS[0], ROWS[1], ROWS[3], *batch])
    assert get_rewritten_partitions(table, files_before) == [
        "2024-01-02",
        "2024-01-03",
        NULL_PARTITION_NAME,
    ]


def test_append_inserts_only_new_keys_and_preserves_existing_files(table, frame):
    files_before = list_data_files(table)
    for _ in range(2):
        table.append_new(frame([(jan(2), None, 30), (jan(2), "c", 6)]))
    assert_rows_equal(table.read(), [*ROWS, (jan(2), "c", 6)])
    assert all(
        files <= list_data_files(table)[partition]
        for partition, files in files_before.items()
    )


def test_append_ignores_uncommitted_output_from_killed_run(table, frame):
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000/day=2024-01-05"
    )
    shutil.copytree(Path(table.path, "day=2024-01-01"), orphaned_task_dir)
    table.append_new(frame([(jan(5), "a", 1)]))
    assert_rows_equal(table.read(), [*ROWS, (jan(5), "a", 1)])


@pytest.mark.parametrize(
    "relation", [DAILY_RELATION, MONTHLY_RELATION], ids=["daily", "monthly"]
)
def test_replace_between_overwrites_only_the_date_range(warehouse, frame, relation):
    table = warehouse[relation].replace(frame(ROWS))
    table.replace_between(frame([(jan(3), "c", 6), (jan(1), "outside", 7)]), jan(2))
    assert_rows_equal(table.read(), [ROWS[0], ROWS[4], (jan(3), "c", 6)])
    assert_rows_equal(table.read_between(jan(2), jan(50)), [(jan(3), "c", 6)])
    assert table.outermost_partition(latest=True) == relation.partitioning.of_day(
        jan(3)
    )


def test_replace_keys_rewrites_only_changed_partitions(spark, table, frame):
    files_before = list_data_files(table)
    keys_df = create_small_dataframe(spark, [("a",), ("b",)], "key string")
    table.replace_keys(keys_df, frame([ROWS[0], ROWS[1], ROWS[1], ROWS[4]]))
    assert_rows_equal(table.read(), [ROWS[0], ROWS[1], ROWS[1], ROWS[2], ROWS[4]])
    assert get_rewritten_partitions(table, files_before) == ["2024-01-02", "2024-02-09"]


def test_unchanged_rows_survive_crash_during_partition_overwrite(
    warehouse, table, frame
):
    with pytest.raises(SimulatedCrash):
        replace(warehouse, on_write=make_crash_hook(DAILY_RELATION))[
            DAILY_RELATION
        ].upsert(frame([(jan(2), "a", 20)]))
    assert_rows_equal(table.read(), ROWS)

    # Simulate the worst case: the old partition is deleted but its replacement is not yet in place.
    shutil.rmtree(Path(table.path, "day=2024-01-02"))
    warehouse[DAILY_RELATION].upsert(frame([(jan(2), "a", 21)]))
    warehouse[DAILY_RELATION].recover()
    assert_rows_equal(table.read(), [ROWS[0], (jan(2), "a", 21), *ROWS[2:]])


def test_recover_ignores_partially_staged_rows(warehouse, table, frame):
    frame([(jan(1), "half", 0)]).write.parquet(
        f"{warehouse.root}/staging/layer/readings/x/rows"
    )
    table.recover()
    assert_rows_equal(table.read(), ROWS)


def test_successful_write_cleans_up_staging_files(warehouse, table, frame):
    table.upsert(frame(ROWS))
    assert not list(Path(warehouse.root, "staging").rglob("*.parquet"))


def test_discard_rejects_directory_not_created_by_current_run(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        HadoopFileSystem(spark, str(tmp_path)).discard(str(tmp_path), marker="ready")


def test_warehouse_root_accepts_uri_with_special_characters(spark, tmp_path, frame):
    table = Warehouse(spark, f"file://{tmp_path}/a, b's/")[DAILY_RELATION].replace(
        frame(ROWS[:2])
    )
    table.upsert(frame(ROWS[2:]))
    assert_rows_equal(table.read(), ROWS)


def test_descriptions_are_persisted_and_republished_after_rebuild(
    warehouse, table, frame
):
    catalog = Catalog(warehouse)
    catalog.publish_table(DAILY_RELATION)
    table.replace(frame(ROWS[:2]))
    catalog.publish_table(DAILY_RELATION)
    assert table.description() == {
        "description": DAILY_RELATION.description,
        "columns": DAILY_RELATION.column_descriptions,
    }
    assert_rows_equal(
        catalog.describe(DAILY_RELATION),
        [
            (
                "readings",
                name,
                dtype,
                DAILY_RELATION.description,
                DAILY_RELATION.column_descriptions[name],
                2,
            )
            for name, dtype in table.read().dtypes
        ],
    )


def test_publish_supports_relative_warehouse_root(spark, tmp_path, frame):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path))
    warehouse[DAILY_RELATION].replace(frame(ROWS))
    catalog = Catalog(warehouse)
    catalog.publish_table(DAILY_RELATION)
    assert_rows_equal(
        catalog.read(DAILY_RELATION).select(*DAILY_RELATION.schema.names), ROWS
    )


def test_publish_does_not_drop_managed_table_with_same_name(spark, warehouse, table):
    spark.sql("CREATE DATABASE taken_layer")
    spark.range(3).write.saveAsTable("taken_layer.readings")
    with pytest.raises(ValueError, match="not an external table"):
        Catalog(warehouse, "taken").publish_table(DAILY_RELATION)
    assert spark.table("taken_layer.readings").count() == 3


def test_materialized_copy_is_deleted_on_context_exit(frame):
    with materialized(frame(ROWS)) as materialized_df:
        assert_rows_equal(materialized_df, ROWS)
        scratch_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir(spark):
    path = new_scratch_path(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir) and path != new_scratch_path(spark, "test")

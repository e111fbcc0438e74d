"""Tests for scratch tables and the row indexing and connected components built on them."""

import random

import pytest

from tenuremart.llm.components import connected_components
from tenuremart.llm.frames import add_row_index
from tenuremart.llm.runtime import SHUFFLE_CLEANUP_CONF, prepare_workers, scratch_tables
from tenuremart.session import new_scratch_path, create_small_dataframe
from tenuremart.sources.files import HadoopFileSystem
from tests.files import SimulatedCrash
from tests.llm.corpus import find_connected_components


def test_scratch_tables_removes_directory_and_restores_config_on_failure(spark):
    scratch_root = new_scratch_path(spark, "test").rpartition("/")[0]

    def snapshot_state():
        return HadoopFileSystem(spark, scratch_root).names_in(
            scratch_root
        ), spark.conf.get(SHUFFLE_CLEANUP_CONF)

    initial_state = snapshot_state()
    with pytest.raises(SimulatedCrash), scratch_tables(spark) as store:
        assert store(store(spark.range(5))).count() == 5
        raise SimulatedCrash("between two steps")
    assert snapshot_state() == initial_state


def test_row_index_is_contiguous_across_partitions(spark):
    df = spark.range(5000, numPartitions=5).selectExpr("xxhash64(id) AS value")
    with scratch_tables(spark) as store:
        actual = add_row_index(df, ["value"], "place", store).orderBy("value").collect()
    assert [row.place for row in actual] == list(range(5000))


def test_components_are_complete_when_edges_span_multiple_tasks(spark):
    prepare_workers(spark)
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1200)],
        (-2, -1),
    ]
    with scratch_tables(spark) as store:
        edges_df = create_small_dataframe(
            spark, [*edges, (-1, -2), (5000, 5000)], "a long, b long"
        )
        actual = dict(
            connected_components(edges_df, store, links_per_task=100).collect()
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert find_connected_components(actual, actual.items()) == expected

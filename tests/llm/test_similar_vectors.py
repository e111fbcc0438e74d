"""Tests for grouping similar embeddings, checked against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from tenuremart.llm import queries
from tenuremart.llm.cross_polytope import (
    VECTORS_PER_BUCKET,
    PolytopeIndex,
    hadamard_transform,
)
from tenuremart.llm.similar_vectors import group_similar_vectors
from tenuremart.session import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)


def embeddings(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(is_similar).tolist()
    )
    return {
        i: (is_similar[i].sum() - 1, min_id, i == min_id)
        for i, min_id in components.items()
    }


def summary(df):
    return {
        i: (row.n_links, row.component_id, row.kept)
        for i, row in collect_by_id(df).items()
    }


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    assert np.array_equal(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("count", [100, 100_000, 1_000_000_000])
def test_maintains_recall_at_threshold_across_index_sizes(count):
    index = PolytopeIndex.sized_for(count, 64, cosine=0.9, recall=0.999)
    planes = np.linalg.qr(np.random.default_rng(5).normal(size=(1000, 64, 2))).Q
    a = index.buckets(planes[..., 0])
    b = index.buckets(planes @ [0.9, math.sqrt(0.19)])
    assert ((a == b[..., :1]) | (b == a[..., :1])).any(axis=(1, 2)).mean() >= 0.99


@pytest.mark.parametrize("count", [100_000, 10_000_000, 1_000_000_000])
def test_unrelated_vectors_per_bucket_stay_bounded(count):
    index = PolytopeIndex.sized_for(count, 64, cosine=0.9, recall=0.5)
    primary_buckets = index.buckets(np.random.default_rng(6).normal(size=(20_000, 64)))[
        :, 0, 0
    ]
    bucket_sizes = np.unique(primary_buckets, return_counts=True)[1]
    collision_rate = (bucket_sizes * (bucket_sizes - 1)).sum() / len(
        primary_buckets
    ) ** 2
    assert collision_rate * count <= VECTORS_PER_BUCKET


@pytest.mark.parametrize("block_vectors", [1024, 16])
def test_counts_edges_once_in_dense_cluster_near_threshold(spark, block_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 48))
    cluster_ids = np.concatenate([np.zeros(150, int), rng.integers(0, 60, 250)])
    vectors = centroids[cluster_ids] + rng.normal(size=(400, 48)) * rng.uniform(
        0, 0.5, (400, 1)
    )
    vectors = np.concatenate([vectors, vectors[[3] * 20], 5 * vectors[:10]])
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual_df = group_similar_vectors(
        embeddings_df, recall=0.999999, block_vectors=block_vectors
    )
    assert summary(actual_df) == brute_force(vectors)


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    similar_vectors = [[1e200, 1e200], [1e-200, 1e-200], [1.0, 1.0, 0.0]]
    rows = [
        *enumerate([*invalid_vectors, *similar_vectors, [-1.0, -1.0]]),
        (None, [2.0, 2.0]),
    ]
    actual_df = group_similar_vectors(
        with_conflicting_columns(embeddings(spark, rows), "kept", "n_links")
    )
    assert_columns_preserved(actual_df.collect())
    expected = {i: (0, i, True) for i in (*range(12), 15)}
    assert summary(actual_df) == expected | {
        i: (3, 12, i == 12) for i in (12, 13, 14, None)
    }


def test_handles_signed_zeros_and_duplicate_rows(spark):
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, 0.0])]
    actual = group_similar_vectors(embeddings(spark, rows)).drop("embedding").collect()
    assert sorted(actual) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]


def test_handles_empty_input(spark):
    assert group_similar_vectors(embeddings(spark, [])).collect() == []


def test_embedding_dedup_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    expected = brute_force(np.array([row.embedding for row in rows]))
    assert summary(queries.embedding_dedup(spark, sample_dir)) == expected

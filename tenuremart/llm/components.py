"""Connected components of a similarity graph, by edge contraction within and across partitions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.llm.arrays import mixed
from tenuremart.llm.runtime import Store

EDGES_PER_TASK = 500_000


def union_find_roots(
    left: np.ndarray, right: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Union the endpoints of each edge. `roots` maps each node to the smallest node in its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the `component` of each `member` in an edge list (two long columns).

    In each iteration, every task runs union-find on its partition and each node picks its
    lowest-ranked candidate root under a reseeded hash. Edges between different roots carry over to
    the next iteration. Partitioning is round-robin, so high-degree nodes don't cause skew.
    """
    edges = store(edges.toDF("left", "right").filter("left != right"))
    labels = edges.toDF("member", "component").limit(0)
    root_mappings = []
    while num_edges := edges.count():
        root_mapping = store(
            _contract_edges(
                edges.repartition(-(-num_edges // links_per_task)), len(root_mappings)
            )
        )
        root_mappings.append(root_mapping)
        for side in ("left", "right"):
            edges = edges.join(root_mapping.toDF(side, f"new_{side}"), side)
        endpoints = F.least("new_left", "new_right"), F.greatest(
            "new_left", "new_right"
        )
        edges = store(
            edges.select(*endpoints)
            .toDF("left", "right")
            .filter("left != right")
            .distinct()
        )
    for root_mapping in reversed(root_mappings):
        resolved = root_mapping.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "member", F.coalesce("final", "component").alias("component")
        )
    return labels


def assign_component_ids(
    members: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each `member`'s connected component."""
    connected = store(
        members.select("member", "first_id").join(
            connected_components(edges, store), "member"
        )
    )
    component_ids = store(
        connected.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    connected = connected.join(component_ids, "component").select(
        "member", "component_id"
    )
    members = members.join(connected, "member", "left")
    return members.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.column_stack([batch["left"], batch["right"]]) for batch in batches
        ]:
            endpoints = np.concatenate(edge_arrays).ravel()
            hashes = mixed(mixed(endpoints.view(np.uint64)) + np.uint64(seed)).view(
                np.int64
            )
            ranks, first_indices, nodes = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            roots = union_find_roots(nodes[0::2], nodes[1::2], np.arange(len(ranks)))
            members = endpoints[first_indices]
            yield pa.record_batch(
                {"member": members, "root": members[roots], "rank": ranks[roots]}
            )

    candidate_roots = edges.mapInArrow(
        find_local_roots, "member long, root long, rank long"
    )
    return candidate_roots.groupBy("member").agg(
        F.min_by("root", "rank").alias("component")
    )

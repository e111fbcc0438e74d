"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected edge list (two columns) with its `component`.

    The label is an arbitrary node of the component. Nodes that have only self-loops are omitted.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbors, using a new seed each time. This shrinks any graph by a constant factor on average,
    so even a long chain needs only a logarithmic number of progressively smaller iterations. Each
    iteration is materialized to shared scratch storage.
    """
    edges = materialize(_normalize_edges(edges), "edges")
    empty_labels = edges.toDF("node", "component").limit(0)
    merge_maps = []
    while not edges.isEmpty():
        merge_map = materialize(
            _find_merge_targets(edges, seed=len(merge_maps)), "merged-nodes"
        )
        merge_maps.append(merge_map)
        edges = edges.join(merge_map.toDF("a", "new_a"), "a").join(
            merge_map.toDF("b", "new_b"), "b"
        )
        edges = materialize(_normalize_edges(edges.select("new_a", "new_b")), "edges")

    labels = merge_maps.pop() if merge_maps else empty_labels
    for merge_map in reversed(merge_maps):
        resolved = merge_map.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), node_col), F.col(node_col).alias("node"))
        for node_col in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))

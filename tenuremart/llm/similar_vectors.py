"""Cluster near-duplicate embeddings by cosine similarity."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.components import assign_component_ids, union_find_roots
from tenuremart.llm.cross_polytope import PolytopeIndex
from tenuremart.llm.frames import unique_column_name
from tenuremart.llm.runtime import Store, prepare_workers, scratch_tables
from tenuremart.llm.tiles import find_skewed_buckets, map_tiles, split_skewed_buckets
from tenuremart.operators.rows import union_all
from tenuremart.session import materialize

COSINES_PER_BATCH = 1 << 18

IndexPairs = tuple[np.ndarray, np.ndarray]


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    block_vectors: int = 4096,
) -> DataFrame:
    """Group rows into connected components by the cosine similarity of their `embedding`.

    Two rows share an edge if their similarity is at least `threshold`. Adds `n_links` (the row's
    degree), `component_id` (the minimum `vec_id` in its component) and `kept` (whether that is the
    row's own id). Candidate pairs come from a `PolytopeIndex`, which finds a pair at the threshold
    with probability `recall` and closer pairs with higher probability. Each candidate is verified
    in double precision. Edges are counted in tiles of `block_vectors` by `block_vectors`, and each
    task emits only the counts and a spanning forest.

    Identical vectors are deduplicated by a 128-bit hash before indexing, but each duplicate row
    still counts as an edge, regardless of its id. Vectors that are null, empty or all zeros, or
    that contain a null or non-finite value, have no edges. Shorter vectors are zero-padded. Other
    columns pass through, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    prepare_workers(vectors.sparkSession)
    key_col = unique_column_name(vectors, "fingerprint")
    vectors = vectors.withColumn(key_col, _fingerprint(F.col("embedding")))
    with scratch_tables(vectors.sparkSession) as store:
        valid_vectors = vectors.filter(F.col(key_col).isNotNull())
        n_distinct, dimensions = valid_vectors.agg(
            F.count_distinct(key_col), F.max(F.size("embedding"))
        ).first()
        index = PolytopeIndex.sized_for(n_distinct, dimensions or 1, threshold, recall)
        members = store(_index_vectors(valid_vectors, key_col, index))
        edges = _find_edges(members, index, threshold, block_vectors, store)
        degrees = edges.groupBy("member").agg(F.sum("links").alias("links"))
        components = assign_component_ids(
            members, edges.select("member", "root"), store
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        components = components.join(degrees, "member", "left").select(
            key_col, n_links, "component_id"
        )
        components = materialize(components.filter("n_links > 0"), "vector-groups")
    result = (
        vectors.drop("n_links", "component_id")
        .join(components, key_col, "left")
        .drop(key_col)
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return result.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": component_id,
            "kept": F.col("vec_id").eqNullSafe(component_id),
        }
    )


def _fingerprint(vector: Column) -> Column:
    """Return a struct of two 64-bit hashes for a finite, non-zero vector, and null otherwise."""
    # Spark orders NaN above infinity, and a null element makes the predicate null.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = F.xxhash64(vector).alias("high"), F.xxhash64(F.size(vector), vector).alias(
        "low"
    )
    return F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.struct(*hashes)
    )


def _index_vectors(vectors: DataFrame, key_col: str, index: PolytopeIndex) -> DataFrame:
    """Deduplicate vectors, then add a `member` id and the buckets to probe in every LSH table."""

    @F.arrow_udf("array<long>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        buckets = index.buckets(_rescale_vectors(embeddings, index.dimensions))
        return arrays.matrix_to_lists(
            buckets.reshape(len(buckets), index.tables * index.probes)
        )

    members = vectors.groupBy(key_col, "embedding")
    members = members.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    members = members.withColumn("probed", compute_buckets("embedding"))
    return members.withColumn("member", F.monotonically_increasing_id())


def _find_edges(
    members: DataFrame,
    index: PolytopeIndex,
    threshold: float,
    block_vectors: int,
    store: Store,
) -> DataFrame:
    """Return the edge count (`links`) and union-find `root` of each matched member, per tile.

    A bucket's left side holds the vectors that probe it, and its right side holds those indexed
    in it. LSH tables are processed sequentially, so the shuffle holds one copy of the vectors per
    probe regardless of the number of tables.
    """

    def explode_probes(df: DataFrame, buckets: Column) -> DataFrame:
        df = df.select("*", F.posexplode(buckets).alias("probe", "bucket"))
        side_flags = {"left": F.lit(True), "right": F.col("probe") % index.probes == 0}
        return df.withColumns(side_flags).drop("probe")

    skewed_buckets = store(
        find_skewed_buckets(explode_probes(members, F.col("probed")), block_vectors)
    )
    edges_by_table = []
    for table in range(index.tables):
        cumulative_probes = F.slice("probed", 1, (table + 1) * index.probes).alias(
            "probed"
        )
        probes_df = members.select("member", "copies", "embedding", cumulative_probes)
        probes_df = explode_probes(
            probes_df, F.slice("probed", -index.probes, index.probes)
        )
        tiled_df = split_skewed_buckets(probes_df, skewed_buckets)
        verify = partial(_verify_candidates, index, table, threshold)
        edges_by_table.append(
            store(map_tiles(tiled_df, verify, "member long, root long, links long"))
        )
    return union_all(edges_by_table)


def _rescale_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Scale each vector by a power of two (exact) to avoid overflow or underflow when squaring."""
    matrix = arrays.lists_to_matrix(embeddings, dimensions, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_candidates(
    index: PolytopeIndex,
    table: int,
    threshold: float,
    batch: pa.RecordBatch,
    tiles: np.ndarray,
) -> pa.RecordBatch:
    member_ids = batch["member"].to_numpy()
    copies = batch["copies"].to_numpy()
    probed = arrays.flatten_lists(batch["probed"])[0].reshape(
        len(batch), table + 1, index.probes
    )
    degrees = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right in _find_similar_pairs(batch, tiles, index.dimensions, threshold):
        left, right = _deduplicate_pairs(left, right, member_ids, probed)
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = union_find_roots(left, right, roots)
    result = pa.record_batch(
        {"member": member_ids, "root": member_ids[roots], "links": degrees}
    )
    return result.filter(degrees > 0)


def _find_similar_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, dimensions: int, threshold: float
) -> Iterator[IndexPairs]:
    """Yield each tile's (left, right) rows that meet `threshold`, using bounded matrix products."""
    vectors = _rescale_vectors(batch["embedding"], dimensions)
    norms = np.linalg.norm(vectors, axis=1)
    side_masks = [np.asarray(batch[side]) for side in ("left", "right")]
    for start, stop in pairwise(
        [*np.flatnonzero(arrays.run_start_mask(tiles)), len(tiles)]
    ):
        left_rows, right_rows = (
            start + np.flatnonzero(mask[start:stop]) for mask in side_masks
        )
        right_matrix = vectors[right_rows].T
        step = COSINES_PER_BATCH // (len(right_rows) + 1) + 1
        for query_rows in np.split(left_rows, range(step, len(left_rows), step)):
            cosines = (
                vectors[query_rows]
                @ right_matrix
                / np.outer(norms[query_rows], norms[right_rows])
            )
            i, j = np.divmod(np.flatnonzero(cosines >= threshold), len(right_rows))
            if (is_distinct := query_rows[i] != right_rows[j]).any():
                yield query_rows[i[is_distinct]], right_rows[j[is_distinct]]


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, member_ids: np.ndarray, probed: np.ndarray
) -> IndexPairs:
    """Keep one direction of each pair, and drop pairs that collided in an earlier LSH table."""

    def probes_bucket_of(
        query: np.ndarray, target: np.ndarray, table: int
    ) -> np.ndarray:
        target_bucket = probed[:, table, 0][target]
        return np.logical_or.reduce(
            [buckets[query] == target_bucket for buckets in probed[:, table].T]
        )

    is_canonical = (member_ids[left] < member_ids[right]) | ~probes_bucket_of(
        right, left, -1
    )
    left = left[is_canonical]
    right = right[is_canonical]
    for earlier_table in range(probed.shape[1] - 1):
        is_new = ~(
            probes_bucket_of(left, right, earlier_table)
            | probes_bucket_of(right, left, earlier_table)
        )
        left, right = left[is_new], right[is_new]
    return left, right

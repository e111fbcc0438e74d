"""Near-duplicate document detection by Jaccard similarity of word shingle sets.

Candidate pairs share a MinHash LSH band, pass an odd sketch filter, and are verified on their full
shingle sets. Duplicate clusters take linear work: identical sets collapse into one member, and each
member is first compared with a single hub, the most central member in its buckets. Pairs that are
still unconnected are then compared in tiles, so no candidate that could merge two groups is missed.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.components import assign_component_ids
from tenuremart.llm.frames import (
    DOC_KEY,
    hint_hash_join,
    join_doc_results,
    select_keyed_texts,
    expand_struct,
)
from tenuremart.llm.odd_sketches import SIGNATURE_SCHEMA, Sketcher, compute_shingle_sets
from tenuremart.llm.runtime import Store, prepare_workers, scratch_tables
from tenuremart.llm.tiles import assign_tiles, iter_tile_pairs, map_tiles
from tenuremart.operators.rows import join_skewed
from tenuremart.session import materialize

Counts = TypeVar("Counts", Column, np.ndarray)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= `threshold`.

    Adds `n_shingles` (see `compute_shingle_sets`), `component_id` (the minimum `doc_id` in the
    component) and `kept` (whether `doc_id` equals `component_id`). `block_shingles` limits memory
    use per tile and does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Duplicate rows get
    identical results. A row with a null id is kept only if every id in its group is null.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1."
        )
    prepare_workers(docs.sparkSession)
    sketcher = Sketcher(shingle_words, threshold)

    @F.arrow_udf(SIGNATURE_SCHEMA)
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return arrays.map_text_blocks(sketcher.sign, texts)

    with scratch_tables(docs.sparkSession) as store:
        texts = select_keyed_texts(docs)
        signatures = store(
            expand_struct(texts, compute_signatures("text")).drop("text")
        )
        members = store(_deduplicate_shingle_sets(signatures))
        candidates = store(_find_lsh_candidates(members))
        shingles = store(_compute_candidate_shingles(candidates, texts, shingle_words))
        hub_edges = store(_find_hub_edges(candidates, shingles, sketcher))
        cross_edges = _find_cross_star_edges(
            candidates, hub_edges, shingles, sketcher, block_shingles, store
        )
        components = assign_component_ids(members, hub_edges.union(cross_edges), store)
        results = signatures.join(
            components.select("fingerprint", "component_id"), "fingerprint", "left"
        )
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        results = materialize(
            results.select(*DOC_KEY, "n_shingles", component_id).distinct(),
            "text-groups",
        )
    grouped = join_doc_results(docs, hint_hash_join(results))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a `member` id and one document's key."""
    representative = F.first(F.struct(*DOC_KEY, "n_shingles", "bands", "sketch")).alias(
        "example"
    )
    distinct_sets = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    distinct_sets = distinct_sets.agg(F.min("doc_id").alias("first_id"), representative)
    member_id = F.monotonically_increasing_id().alias("member")
    return distinct_sets.select(member_id, "fingerprint", "first_id", "example.*")


def _find_lsh_candidates(members: DataFrame) -> DataFrame:
    """Return members that share an LSH bucket, with `shared_bands` and total bucket size `met`."""
    entries = members.select("member", F.posexplode("bands").alias("band", "bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    collisions = join_skewed(entries, bucket_sizes, ["bucket"], "inner").groupBy(
        "member"
    )
    collisions = collisions.agg(
        F.collect_list("band").alias("shared_bands"), F.sum("count").alias("met")
    )
    return members.drop("fingerprint", "first_id").join(
        hint_hash_join(collisions), "member"
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    entries = candidates.withColumn("band", F.explode("shared_bands"))
    return entries.withColumn("bucket", F.col("bands")[F.col("band")])


def _compute_candidate_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return arrays.map_text_blocks(
            lambda block: arrays.to_list_array(
                *compute_shingle_sets(block, shingle_words)
            ),
            texts,
        )

    candidate_texts = join_doc_results(
        texts, hint_hash_join(candidates.select(*DOC_KEY, "member")), "inner"
    )
    return candidate_texts.dropDuplicates(["member"]).select(
        "member", compute_shingles("text").alias("shingles")
    )


def _find_hub_edges(
    candidates: DataFrame, shingles: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return at most one verified edge per `member`, to the most central `hub` with a similar sketch."""
    entries = _explode_buckets(candidates).select("bucket", "met", "member", "sketch")
    hubs = entries.groupBy("bucket").agg(
        F.max(F.struct("met", "member", "sketch")).alias("hub")
    )
    differing_bits = F.zip_with(
        "sketch", "hub.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    is_similar = (
        F.aggregate(differing_bits, F.lit(0), lambda acc, x: acc + x)
        <= sketcher.max_differing_bits
    )
    hub_candidates = join_skewed(entries, hubs, ["bucket"], "inner")
    hub_candidates = hub_candidates.filter(
        (F.col("member") != F.col("hub.member")) & is_similar
    )
    pairs = hub_candidates.groupBy("member").agg(F.max("hub")["member"].alias("hub"))
    pairs = shingles.join(hint_hash_join(pairs), "member")
    pairs = pairs.join(shingles.toDF("hub", "hub_shingles").hint("merge"), "hub")
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    return pairs.filter(
        _meets_jaccard_threshold(overlap, total_size, sketcher.threshold)
    ).select("member", "hub")


def _find_cross_star_edges(
    candidates: DataFrame,
    hub_edges: DataFrame,
    shingles: DataFrame,
    sketcher: Sketcher,
    block_shingles: int,
    store: Store,
) -> DataFrame:
    """Return enough edges to connect all similar members of a bucket that are in different stars.

    A star is the set of members assigned to one hub. The star of a bucket's hub appears only on
    the right side, so it is never compared with itself. Shingle sets are joined only for members
    that have a similar sketch in their tile.
    """
    with_hubs = candidates.join(hub_edges, "member", "left")
    entries = _explode_buckets(
        store(with_hubs.withColumn("star", F.coalesce("hub", "member")))
    )
    earlier_bands = F.slice("bands", 1, F.col("band")).alias("earlier_bands")
    entries = entries.select(
        "bucket", "member", "star", "met", "n_shingles", "sketch", earlier_bands
    )
    main_stars = entries.groupBy("bucket").agg(
        F.max(F.struct("met", "member", "star"))["star"].alias("main"),
        (F.min("star") != F.max("star")).alias("divided"),
    )
    entries = join_skewed(entries, main_stars.filter("divided"), ["bucket"], "inner")
    entries = entries.withColumns(
        {"left": F.col("star") != F.col("main"), "right": F.lit(True)}
    )
    entries = store(entries.drop("met", "main", "divided"))
    tiled = assign_tiles(
        entries, F.col("n_shingles") + sketcher.samples, block_shingles
    )
    filtered = map_tiles(
        tiled, partial(_filter_candidates, sketcher), tiled.schema.toDDL()
    )
    filtered = shingles.join(hint_hash_join(filtered), "member")
    return map_tiles(
        filtered, partial(_verify_candidates, sketcher), "member long, hub long"
    )


def _candidate_pairs(sketcher: Sketcher, batch: pa.RecordBatch, tiles: np.ndarray):
    """Yield row index pairs from different stars with similar sketches, in their first shared band."""
    member, star, size = (
        batch[name].to_numpy() for name in ("member", "star", "n_shingles")
    )
    sketches = arrays.lists_to_matrix(
        batch["sketch"], sketcher.sketch_bits // 64, np.int64
    )
    earlier_bands = arrays.lists_to_matrix(
        batch["earlier_bands"], sketcher.banding[0], np.int64
    )
    band = batch["earlier_bands"].value_lengths().to_numpy()
    on_both_sides = np.logical_and(batch["left"], batch["right"])
    for a, b in iter_tile_pairs(batch, tiles):
        is_reverse_pair = on_both_sides[a] & on_both_sides[b] & (member[a] > member[b])
        passes_size_filter = _meets_jaccard_threshold(
            np.minimum(size[a], size[b]), size[a] + size[b], sketcher.threshold
        )
        mask = (star[a] != star[b]) & ~is_reverse_pair & passes_size_filter
        a, b = a[mask], b[mask]
        distance = np.bitwise_count((sketches[a] ^ sketches[b]).view(np.uint64)).sum(
            axis=1
        )
        a = a[distance <= sketcher.max_differing_bits]
        b = b[distance <= sketcher.max_differing_bits]
        is_first_collision = (earlier_bands[a] != earlier_bands[b]).sum(axis=1) == band[
            a
        ]
        yield a[is_first_collision], b[is_first_collision]


def _filter_candidates(
    sketcher: Sketcher, batch: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(batch), bool)
    for a, b in _candidate_pairs(sketcher, batch, tiles):
        is_candidate[a] = is_candidate[b] = True
    return batch.filter(is_candidate)


def _verify_candidates(
    sketcher: Sketcher, batch: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    shingles, offsets = arrays.flatten_lists(batch["shingles"])
    shingles = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    shingle_sets = np.split(shingles, offsets[1:-1])
    in_row_set = np.zeros(len(shingles), bool)
    components = batch["star"].to_numpy().copy()
    edges = []
    for a, b in _candidate_pairs(sketcher, batch, tiles):
        for start, stop in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(a)), len(a)]
        ):
            row, others = a[start], b[start:stop]
            if not len(others := others[components[others] != components[row]]):
                continue
            in_row_set[shingle_sets[row]] = True
            matches = in_row_set.take(
                np.concatenate([shingle_sets[other] for other in others.tolist()])
            )
            in_row_set[shingle_sets[row]] = False
            overlap = np.add.reduceat(
                matches, arrays.sizes_to_offsets(sizes[others])[:-1]
            )
            for other in others[
                _meets_jaccard_threshold(
                    overlap, sizes[row] + sizes[others], sketcher.threshold
                )
            ]:
                if components[other] != components[row]:
                    components[components == components[other]] = components[row]
                    edges.append((row, other))
    endpoints = batch["member"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.record_batch({"member": endpoints[:, 0], "hub": endpoints[:, 1]})


def _meets_jaccard_threshold(
    overlap: Counts, total_size: Counts, threshold: float
) -> Counts:
    """Check the Jaccard threshold in integer arithmetic. `total_size` is the sum of both set sizes."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    return overlap * ratio.denominator >= (total_size - overlap) * ratio.numerator

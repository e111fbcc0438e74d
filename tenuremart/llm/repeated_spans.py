"""Exact substring deduplication using a sparse suffix sort.

1. Split texts into chunks around anchors (see `anchors`). Only the anchor hashes are shuffled.
   Chunks with a unique anchor are dropped, since none of their windows can be duplicates.
2. Extract the remaining chunks and bucket them by anchor, splitting any skewed buckets.
3. Sort the suffixes in each bucket (see `suffix_sort`). Adjacent suffixes whose longest common
   prefix (LCP) is long enough identify the bytes to remove.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.anchors import Pieces, find_anchored_chunks
from tenuremart.llm.frames import (
    DOC_KEY,
    hint_hash_join,
    join_doc_results,
    select_keyed_texts,
)
from tenuremart.llm.runtime import Store, prepare_workers, scratch_tables
from tenuremart.llm.suffix_sort import sort_suffixes
from tenuremart.operators.rows import join_skewed, union_all
from tenuremart.session import materialize

SPAN_COLUMNS = (*DOC_KEY, "start", "stop")
SPAN_SCHEMA = "doc_id long, text_hash int, start int, stop int"

# Maximum number of sub-chunks per iteration when splitting a chunk in a skewed bucket.
SPLIT_FANOUT = 12


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_pieces: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    All occurrences are removed, including the first, even if they overlap or are in the same
    document. Adds `removed_spans` (maximal removed UTF-8 byte ranges, `stop` exclusive) and
    `kept_bytes`, which is binary because a range may end mid-character. `bucket_pieces` only limits
    how many chunks are sorted together; the result is exact for any value.

    Null texts are treated as empty, and texts shorter than `min_bytes` are left intact. Each row
    counts separately even if its id is null or not unique, so repeated rows count as duplicates.
    """
    if min_bytes < 1 or bucket_pieces < 1:
        raise ValueError("min_bytes and bucket_pieces must be positive.")
    prepare_workers(docs.sparkSession)
    with scratch_tables(docs.sparkSession) as store:
        anchor_bytes = max(1, min_bytes // 3)
        chunks = _find_shared_chunks(
            select_keyed_texts(docs), min_bytes, anchor_bytes, store
        )
        spans = _repeats(chunks, min_bytes, anchor_bytes, bucket_pieces, store)
        doc_spans = materialize(_merged(spans), "repeated-spans")
    result = join_doc_results(docs, hint_hash_join(doc_spans))
    result = result.withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
    return result.withColumn(
        "kept_bytes", _remove_spans(F.col("text"), F.col("removed_spans"))
    )


def _find_shared_chunks(
    texts: DataFrame, window_size: int, anchor_bytes: int, store: Store
) -> DataFrame:
    """Return the chunks with a non-unique anchor, including their `bytes`, plus periodic ranges."""

    def locate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["text"])
            if parts := list(
                find_anchored_chunks(data, offsets, window_size, anchor_bytes)
            ):
                chunks = Pieces(*map(np.concatenate, zip(*parts)))
                text_starts = offsets[chunks.text]
                spans = _build_span_columns(
                    batch,
                    chunks.text,
                    chunks.start - text_starts,
                    chunks.stop - text_starts,
                )
                anchor_columns = {
                    "lead": chunks.lead.astype(np.int32),
                    "bucket": chunks.anchor_hash,
                }
                yield pa.record_batch(
                    spans | anchor_columns | {"periodic": chunks.periodic}
                )

    def extract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.flatten_bytes(batch["text"])
            parent_rows = batch["places"].value_parent_indices().to_numpy()
            locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            starts = locations["start"].to_numpy() + offsets[parent_rows]
            sizes = locations["stop"].to_numpy() - locations["start"].to_numpy()
            sizes[locations["periodic"].to_numpy(zero_copy_only=False)] = 0
            for part in arrays.slice_by_size(sizes, arrays.BLOCK_BYTES):
                _, positions = arrays.expand_ranges(
                    starts[part], starts[part] + sizes[part]
                )
                content = arrays.to_binary_array(
                    data[positions], arrays.sizes_to_offsets(sizes[part])
                )
                columns = {
                    name: batch[name].take(parent_rows[part]) for name in DOC_KEY
                }
                columns |= {
                    name: locations[name][part] for name in locations.schema.names
                }
                yield pa.record_batch(columns | {"bytes": content.cast(pa.binary())})

    schema = f"{SPAN_SCHEMA}, lead int, bucket long, periodic boolean"
    all_chunks = store(texts.mapInArrow(locate_chunks, schema))
    anchored = all_chunks.filter("NOT periodic")
    shared_buckets = anchored.groupBy("bucket").count().filter("count > 1")
    candidates = union_all(
        [
            join_skewed(anchored, shared_buckets, ["bucket"], "semi"),
            all_chunks.filter("periodic"),
        ]
    )
    location = F.struct("start", "stop", "lead", "bucket", "periodic")
    candidates = store(
        candidates.repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(location).alias("places"))
    )
    return store(
        join_doc_results(texts, hint_hash_join(candidates), "inner").mapInArrow(
            extract_chunks, f"{schema}, bytes binary"
        )
    )


def _repeats(
    chunks: DataFrame,
    window_size: int,
    anchor_bytes: int,
    bucket_pieces: int,
    store: Store,
) -> DataFrame:
    """Return spans that cover exactly the repeated windows in the chunks.

    In a skewed bucket, identical chunks are marked as repeated in full and then deduplicated. The
    remaining chunks are rebucketed on longer anchors, until the anchor covers the whole window.
    """
    spans = [chunks.filter("periodic").select(*SPAN_COLUMNS)]
    to_sort = []
    chunks = chunks.filter("NOT periodic")
    windows_per_chunk = window_size - anchor_bytes + 1
    dedup_keys = ["bucket", "lead", "bytes"]
    while True:
        skewed_buckets = store(
            chunks.groupBy("bucket").count().filter(F.col("count") > bucket_pieces)
        )
        to_sort.append(
            chunks.join(skewed_buckets, "bucket", "anti").select(
                *DOC_KEY, "start", *dedup_keys
            )
        )
        if skewed_buckets.isEmpty():
            break
        skewed_chunks = chunks.join(skewed_buckets, "bucket", "semi")
        first_occurrence = F.min(F.struct(*DOC_KEY, "start")).alias("first")
        distinct = store(
            skewed_chunks.groupBy(*dedup_keys).agg(
                first_occurrence, F.count("*").alias("copies")
            )
        )
        spans.append(
            skewed_chunks.join(
                distinct.filter("copies > 1"), dedup_keys, "semi"
            ).select(*SPAN_COLUMNS)
        )
        if windows_per_chunk == 1:
            break
        windows_per_chunk = -(-windows_per_chunk // SPLIT_FANOUT)
        chunks = store(
            _split_chunks(
                distinct.select("first.*", *dedup_keys), window_size, windows_per_chunk
            )
        )

    def find_repeated_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[part]
            for batch in batches
            for part in arrays.slice_texts(batch["bytes"])
        )
        for batch, bucket_ids in arrays.rebatch_by_group(blocks, "bucket"):
            yield _find_repeats_in_buckets(batch, bucket_ids, window_size)

    partitioned = (
        union_all(to_sort).repartition("bucket").sortWithinPartitions("bucket")
    )
    return union_all([*spans, partitioned.mapInArrow(find_repeated_spans, SPAN_SCHEMA)])


def _split_chunks(chunks: DataFrame, window_size: int, step: int) -> DataFrame:
    """Split chunks by each window's lead (its distance before the anchor), in bins of `step`.

    A sub-chunk's new anchor is the byte range shared by all windows in its bin.
    """
    min_lead = F.col("lead") - (F.length("bytes") - window_size)
    shifts = F.sequence(min_lead - min_lead % step, F.col("lead"), F.lit(step))
    chunks = chunks.withColumn("shift", F.explode(shifts))
    low_lead = F.greatest(min_lead, "shift")
    high_lead = F.least("lead", F.col("shift") + step - 1)
    offset = F.col("lead") - high_lead
    anchor = F.substring(
        "bytes", F.col("lead") - F.col("shift") + 1, window_size - step + 1
    )
    return chunks.select(
        *DOC_KEY,
        (F.col("start") + offset).alias("start"),
        (F.col("start") + F.col("lead") - low_lead + window_size).alias("stop"),
        F.xxhash64("bucket", "shift", anchor).alias("bucket"),
        (high_lead - F.col("shift")).alias("lead"),
        F.substring("bytes", offset + 1, window_size + high_lead - low_lead).alias(
            "bytes"
        ),
    )


def _find_repeats_in_buckets(
    batch: pa.RecordBatch, bucket_ids: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Sort backwards from the anchors to find where repeats start, then forwards for their lengths."""
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    starts, stops = offsets[:-1], offsets[1:]
    anchors = starts + batch["lead"].to_numpy()
    order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchors, len(data) - starts, bucket_ids
    )

    # The backward LCP of any two chunks equals that of some adjacent pair, so only try those values.
    lcp_keys = np.unique((bucket_ids * window_size + backward_lcp)[backward_lcp >= 0])
    min_backward_lcp = np.maximum(window_size - (stops - anchors)[order], 0)
    ranks, groups = arrays.expand_ranges(
        np.searchsorted(lcp_keys, bucket_ids * window_size + min_backward_lcp, "left"),
        np.searchsorted(
            lcp_keys,
            bucket_ids * window_size + _max_adjacent_lcp(backward_lcp),
            "right",
        ),
    )
    group_order = np.argsort(groups, kind="stable")
    chunk_rows = order[ranks[group_order]]
    groups = groups[group_order]
    suffix_starts = anchors[chunk_rows] - lcp_keys[groups] % window_size

    order, forward_lcp = sort_suffixes(data, suffix_starts, stops[chunk_rows], groups)
    lengths = _max_adjacent_lcp(forward_lcp)
    repeated = order[lengths >= window_size]
    lengths = lengths[lengths >= window_size]
    chunk_rows = chunk_rows[repeated]
    span_starts = (
        batch["start"].to_numpy()[chunk_rows]
        + suffix_starts[repeated]
        - starts[chunk_rows]
    )
    return pa.record_batch(
        _build_span_columns(batch, chunk_rows, span_starts, span_starts + lengths)
    )


def _max_adjacent_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _build_span_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict[str, pa.Array]:
    columns = {name: batch[name].take(rows) for name in DOC_KEY}
    return columns | {
        "start": pa.array(starts, pa.int32()),
        "stop": pa.array(stops, pa.int32()),
    }


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "opens", F.col("start") > F.coalesce(prev_max_stop, F.lit(-1))
    )
    cumulative_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    runs = spans.withColumn("run", F.count_if("opens").over(cumulative_window)).groupBy(
        *DOC_KEY, "run"
    )
    runs = runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "stop")))
    return runs.groupBy(*DOC_KEY).agg(sorted_spans.alias("removed_spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` with the given disjoint spans removed."""

    @F.arrow_udf("binary")
    def remove_byte_ranges(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(texts)
        parent_rows = removed_spans.value_parent_indices().to_numpy()
        starts, stops = (
            field.to_numpy() for field in removed_spans.flatten().flatten()
        )
        bounds = np.column_stack([starts, stops]) + offsets[parent_rows, None]
        sizes = np.diff(bounds.ravel(), prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        cumulative_removed = arrays.sizes_to_offsets(
            np.bincount(parent_rows, stops - starts, len(texts))
        )
        return arrays.to_binary_array(kept_bytes, offsets - cumulative_removed).cast(
            pa.binary()
        )

    return remove_byte_ranges(text.cast("binary"), spans)

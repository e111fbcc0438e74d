"""Detect documents that contain benchmark items, even when their passages are reordered."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenuremart.llm import arrays
from tenuremart.llm.frames import (
    DOC_KEY,
    join_doc_results,
    select_keyed_texts,
    text_or_empty,
)
from tenuremart.llm.runtime import Store, prepare_workers, scratch_tables
from tenuremart.llm.string_tiling import Tile, greedy_string_tiling
from tenuremart.llm.words import alphanumeric, split_words
from tenuremart.operators.rows import join_skewed
from tenuremart.session import materialize

MATCH_SCHEMA = (
    "doc_id long, text_hash int, item_id long, coverage double, "
    "tiles array<struct<item_start: int, text_start: int, length: int>>"
)
TILES_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))

# Frequent seeds are salted to limit skew, targeting this many (text, item) pairs per join key.
PAIRS_PER_SALT = 10_000


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    min_coverage: float = 0.5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag documents that cover at least `min_coverage` of a benchmark item (`item_id`, `text`).

    Words are lowercased alphanumeric runs. Coverage is the fraction of an item's words in the
    tiles of at least `min_words` words that `greedy_string_tiling` matches to the document. Adds
    `benchmark_matches` (item, coverage and tiles, measured in words) and `contaminated`.

    A benchmark smaller than `shard_bytes` is broadcast as an index of its seeds (word n-grams), so
    the search needs no shuffle. A larger one stays distributed and is joined to the documents on
    seed, with the same result. Matching then takes two scans, regardless of benchmark size.

    Null texts, empty texts and items shorter than `min_words` words never match. Duplicate items
    count once, duplicate documents get identical results, and ids may be null.
    """
    matches = _find_matches(docs, benchmark, min_words, min_coverage, shard_bytes)
    flagged = join_doc_results(docs, matches)
    match_list = F.coalesce("benchmark_matches", F.array())
    return flagged.withColumns(
        {"benchmark_matches": match_list, "contaminated": F.size(match_list) > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    min_coverage: float = 0.5,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag, preserving the input schema.

    Only the keys to drop are materialized, so the planner can broadcast them if there are few.
    """
    matches = _find_matches(docs, benchmark, min_words, min_coverage, shard_bytes)
    return join_doc_results(
        docs, materialize(matches.select(*DOC_KEY), "contaminated"), "anti"
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int,
    min_coverage: float,
    shard_bytes: int,
) -> DataFrame:
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1."
        )
    prepare_workers(docs.sparkSession)
    texts = select_keyed_texts(docs).withColumn("text", text_or_empty())
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        items = store(items.distinct())
        if (
            items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        ) < shard_bytes:
            matches = _search_by_broadcast(
                texts, SeedIndex(items.toArrow(), min_words), min_coverage, store
            )
        else:
            matches = _search_by_join(texts, items, min_words, min_coverage, store)
        match = F.struct("item_id", "coverage", "tiles")
        match_list = F.sort_array(F.collect_set(match)).alias("benchmark_matches")
        return materialize(
            matches.groupBy(*DOC_KEY).agg(match_list), "benchmark-matches"
        )


def _search_by_broadcast(
    texts: DataFrame, index: "SeedIndex", min_coverage: float, store: Store
) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            if matches := list(
                broadcast_index.value.matches(block["text"], min_coverage)
            ):
                rows, item_indices, coverages, tiles = map(list, zip(*matches))
                columns = {name: block[name].take(rows) for name in DOC_KEY}
                columns |= {
                    "item_id": broadcast_index.value.item_ids.take(item_indices),
                    "coverage": coverages,
                }
                yield pa.record_batch(
                    columns | {"tiles": pa.array(tiles, TILES_ARROW_TYPE)}
                )

    try:
        return store(texts.mapInArrow(search_batches, MATCH_SCHEMA))
    finally:
        broadcast_index.destroy()


def _search_by_join(
    texts: DataFrame, items: DataFrame, width: int, min_coverage: float, store: Store
) -> DataFrame:
    """Tile the pairs whose seed coverage, an upper bound on tile coverage, meets the threshold."""

    def tile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            seeded_texts = (
                _Seeded(block[name], width) for name in ("item_text", "text")
            )
            coverages, tiles = map(list, zip(*_tile_pairs(*seeded_texts)))
            columns = {name: block[name] for name in (*DOC_KEY, "item_id")} | {
                "coverage": coverages
            }
            yield pa.record_batch(
                columns | {"tiles": pa.array(tiles, TILES_ARROW_TYPE)}
            )

    texts = texts.withColumn("doc", F.xxhash64("text"))
    items = store(items.withColumn("item", F.monotonically_increasing_id()))
    seeds = _extract_seeds(texts, "doc", width).select("doc", "seed")
    seed_matches = _salted_join_seeds(
        seeds, store(_extract_seeds(items, "item", width)), store
    )
    positions = F.flatten(
        F.collect_list(F.sequence("start", F.col("start") + width - 1))
    )
    pairs = seed_matches.groupBy("doc", "item", "words").agg(
        F.size(F.array_distinct(positions)).alias("n")
    )
    pairs = store(
        pairs.filter(F.col("n") / F.col("words") >= min_coverage).select("doc", "item")
    )
    pairs = pairs.join(items.withColumnRenamed("text", "item_text"), "item").join(
        texts, "doc"
    )
    return pairs.mapInArrow(tile_batches, MATCH_SCHEMA).filter(
        F.col("coverage") >= min_coverage
    )


def _extract_seeds(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Return one row per `seed`, with its `start` and its text's `key` and word count (`words`)."""

    def explode_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches):
            seeded = _Seeded(block["text"], width)
            starts, text_indices = seeded.whole(np.arange(len(seeded.seeds)))
            yield pa.record_batch(
                {
                    key: block[key].take(text_indices),
                    "seed": seeded.seeds[starts].view(np.int64),
                    "start": starts - seeded.offsets[text_indices],
                    "words": np.diff(seeded.offsets)[text_indices],
                }
            )

    schema = f"{key} long, seed long, start long, words long"
    return texts.select(key, "text").mapInArrow(explode_seeds, schema)


def _salted_join_seeds(
    seeds: DataFrame, postings: DataFrame, store: Store
) -> DataFrame:
    """Join each `doc` to its seeds' postings, replicating those of frequent seeds across salts."""
    hits = store(
        join_skewed(
            seeds, postings.groupBy("seed").count(), ["seed"], "inner"
        ).distinct()
    )
    num_salts = F.least(F.count("*"), F.ceil(F.sum("count") / PAIRS_PER_SALT))
    salt_counts = store(hits.groupBy("seed").agg(num_salts.alias("salts")))
    hits = hits.join(salt_counts, "seed").select(
        "doc", "seed", F.pmod("doc", "salts").alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    return hits.join(
        postings.join(salt_counts, "seed").withColumn("salt", all_salts),
        ["seed", "salt"],
    )


def _tile_pairs(
    items: "_Seeded", docs: "_Seeded"
) -> Iterator[tuple[float, list[Tile]]]:
    """Yield the coverage and tiles of each item against the document at the same index."""
    for item_span, doc_span in zip(pairwise(items.offsets), pairwise(docs.offsets)):
        item_span = slice(*item_span)
        doc_span = slice(*doc_span)
        shared_starts = np.flatnonzero(
            np.isin(docs.seeds[doc_span], items.seeds[item_span])
        )
        shared_starts = shared_starts[
            doc_span.start + shared_starts + docs.width <= doc_span.stop
        ]
        tiles = _tile_seed_regions(
            items.tokens[item_span], docs.tokens[doc_span], shared_starts, docs.width
        )
        yield sum(tile.length for tile in tiles) / (
            item_span.stop - item_span.start
        ), tiles


class _Seeded:
    """Word hashes for a batch of texts, and the hash of the seed starting at each word."""

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(texts, alphanumeric).lowered()
        self.tokens = words.hashes()
        self.offsets = words.offsets
        self.width = width
        self.seeds = arrays.mixed(arrays.hash_ngrams(self.tokens, width))

    def whole(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `starts` whose seed does not cross a text boundary, and their text indices."""
        text_indices = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + self.width <= self.offsets[text_indices + 1]
        return starts[in_bounds], text_indices[in_bounds]


class SeedIndex:
    """Inverted index from each seed (an n-gram of `width` words) to its benchmark positions."""

    def __init__(self, items: pa.Table, width: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.width = width
        self.items = _Seeded(items["text"].combine_chunks(), width)
        starts, item_indices = self.items.whole(np.arange(len(self.items.seeds)))
        order = np.argsort(self.items.seeds[starts])
        self.starts = starts[order]
        self.owners = item_indices[order]
        self.seeds = self.items.seeds[self.starts]
        # A prefilter on the seeds' low bits rejects most positions before the binary search.
        self.screen = np.zeros(16 << len(self.seeds).bit_length(), bool)
        self.screen[self._low_bits(self.seeds)] = True

    def matches(
        self, texts: pa.Array, min_coverage: float
    ) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield the text index, item index, coverage and tiles of each match."""
        docs = _Seeded(texts, self.width)
        starts, rows = docs.whole(
            np.flatnonzero(self.screen[self._low_bits(docs.seeds)])
        )
        is_indexed = np.less(*self._postings(docs.seeds[starts]))
        starts = starts[is_indexed]
        rows = rows[is_indexed]
        for run_start, run_stop in pairwise(
            [*np.flatnonzero(arrays.run_start_mask(rows)), len(rows)]
        ):
            row = rows[run_start]
            hits = starts[run_start:run_stop]
            for item_index in self._promising(docs.seeds[hits], min_coverage):
                item_span = slice(*self.items.offsets[item_index : item_index + 2])
                shared_starts = (
                    hits[np.isin(docs.seeds[hits], self.items.seeds[item_span])]
                    - docs.offsets[row]
                )
                doc_tokens = docs.tokens[docs.offsets[row] :]
                tiles = _tile_seed_regions(
                    self.items.tokens[item_span], doc_tokens, shared_starts, self.width
                )
                coverage = sum(tile.length for tile in tiles) / (
                    item_span.stop - item_span.start
                )
                if coverage >= min_coverage:
                    yield row, item_index, coverage, tiles

    def _promising(self, seeds: np.ndarray, min_coverage: float) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the threshold."""
        _, postings = arrays.expand_ranges(*self._postings(np.unique(seeds)))
        postings = postings[np.argsort(self.starts[postings])]
        newly_covered = np.minimum(
            np.diff(self.starts[postings], prepend=-self.width), self.width
        )
        item_indices, group_starts = np.unique(self.owners[postings], return_index=True)
        item_lengths = (
            self.items.offsets[item_indices + 1] - self.items.offsets[item_indices]
        )
        return item_indices[
            np.add.reduceat(newly_covered, group_starts) / item_lengths >= min_coverage
        ]

    def _postings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.seeds, seeds), np.searchsorted(
            self.seeds, seeds, "right"
        )

    def _low_bits(self, seeds: np.ndarray) -> np.ndarray:
        return seeds.view(np.int64) & (len(self.screen) - 1)


def _tile_seed_regions(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray, width: int
) -> list[Tile]:
    """Tile only the words of `text` inside shared seeds, since no other word can be in a tile."""
    positions = np.unique(starts[:, None] + np.arange(width))
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    tokens, positions = np.insert(text[positions], gaps, 0), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_string_tiling(item.tolist(), tokens.tolist(), width)
    return [tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles]

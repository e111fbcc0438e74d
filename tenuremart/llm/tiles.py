"""Comparing the members of hash buckets in tiles of bounded size, without listing pairs as rows.

A bucket has a left and a right side, and a member may be on both. Each side is cut into blocks,
and a tile is one left block with one right block. Most buckets are a single tile, and a crowded
one is spread over many tasks.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenuremart.llm.arrays import slice_by_size, expand_ranges, rebatch_by_group
from tenuremart.operators.rows import join_skewed

WORKING_MEMORY_BYTES = 16 << 20


def assign_tiles(members: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """Repeat each row for every `tile` of its `bucket` that it belongs to.

    `members` has a long `bucket` and `member` and the booleans `left` and `right`, which in the
    result hold for that tile. Buckets with nothing to compare are left out.
    """
    shapes = _count_bucket_blocks(members, weight, block_weight)
    return _explode_tiles(join_skewed(members, shapes, ["bucket"], "inner"))


def find_skewed_buckets(members: DataFrame, block_rows: int) -> DataFrame:
    """The buckets that need more than one tile, with the number of blocks on each side."""
    return _count_bucket_blocks(members, F.lit(1), block_rows).filter(
        "left_blocks > 1 OR right_blocks > 1"
    )


def split_skewed_buckets(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """`deal_into_tiles` for wide rows, where every bucket that is not `crowded` is one tile.

    Store `crowded` first. If it proves small, the rows are not shuffled to meet it.
    """
    return _explode_tiles(
        members.join(crowded, "bucket", "left").fillna(1, crowded.columns[1:])
    )


def map_tiles(
    dealt: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `compare` on batches of whole tiles, with the number of each row's tile."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, "bucket", "tile"):
            yield compare(batch, tiles)

    together = dealt.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return together.mapInArrow(compare_tiles, schema)


def iter_tile_pairs(
    batch: pa.RecordBatch, tiles: np.ndarray, pair_bytes: int = 512
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The left and right row of each pair in a tile, as many at a time as fit `WORKING_BYTES`."""
    lefts, rights = (np.flatnonzero(batch[side]) for side in ("left", "right"))
    starts = np.searchsorted(tiles[rights], tiles[lefts], "left")
    stops = np.searchsorted(tiles[rights], tiles[lefts], "right")
    for part in slice_by_size(stops - starts, WORKING_MEMORY_BYTES // pair_bytes):
        owners, places = expand_ranges(starts[part], stops[part])
        yield lefts[part][owners], rights[places]


def _count_bucket_blocks(
    members: DataFrame, weight: Column, block_weight: int
) -> DataFrame:
    def blocks(side: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side), weight)) / block_weight).alias(
            f"{side}_blocks"
        )

    shapes = members.groupBy("bucket").agg(
        blocks("left"), blocks("right"), F.count("*").alias("n")
    )
    return shapes.filter("n > 1 AND left_blocks > 0 AND right_blocks > 0").drop("n")


def _explode_tiles(members: DataFrame) -> DataFrame:
    height = F.col("left_blocks")
    width = F.col("right_blocks")
    row = F.pmod(F.xxhash64("member"), height)
    column = F.pmod(F.xxhash64("member"), width)
    across = F.when(F.col("left"), F.sequence(row * width, (row + 1) * width - 1))
    down = F.when(F.col("right"), F.sequence(column, height * width - 1, width))
    tiles = F.array_union(across.otherwise(F.array()), down.otherwise(F.array()))
    sides = {
        "left": F.col("left") & (F.expr("tile DIV right_blocks") == row),
        "right": F.col("right") & (F.col("tile") % width == column),
    }
    dealt = members.withColumn("tile", F.explode(tiles))
    return dealt.withColumns(sides).drop("left_blocks", "right_blocks")

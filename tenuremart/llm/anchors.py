"""Winnowing to select a sparse subset of suffixes for sorting.

The anchor of a byte window is its fixed-length substring with the minimum hash, so identical
windows have identical anchors at the same offset. Consecutive windows usually share an anchor and
are grouped into a chunk. Every window belongs to exactly one chunk.

See Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from tenuremart.llm.arrays import run_start_mask

WINDOWS_PER_BATCH = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15


class Pieces(NamedTuple):
    """Text chunks as byte ranges. `lead` is the anchor's offset from the start of its chunk."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    lead: np.ndarray
    anchor_hash: np.ndarray
    periodic: np.ndarray

    def take(self, selector: np.ndarray) -> "Pieces":
        """Select chunks by index array or boolean mask."""
        return Pieces(*(column[selector] for column in self))


def find_anchored_chunks(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Iterator[Pieces]:
    """Yield the chunks of the texts concatenated in `data`, with positions relative to `data`.

    Periodic text would produce a chunk every few bytes, so a run of identical chunks is collapsed
    into its first chunk plus one `periodic` range, which is known to be a duplicate.
    """
    for batch_start in range(0, len(data) - window_bytes + 1, WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + window_bytes - 1],
            anchor_bytes,
        )
        anchors = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        starts = np.flatnonzero(run_start_mask(anchors))
        stops = np.append(starts[1:], len(anchors)) + window_bytes - 1
        anchors = anchors[starts].astype(np.int64)
        text_indices = np.searchsorted(offsets, batch_start + anchors, "right") - 1
        starts = np.maximum(batch_start + starts, offsets[text_indices])
        stops = np.minimum(batch_start + stops, offsets[text_indices + 1])
        anchor_offsets = batch_start + anchors - starts
        periodic = np.zeros(len(text_indices), bool)
        chunks = Pieces(
            text_indices,
            starts,
            stops,
            anchor_offsets,
            hashes[anchors].view(np.int64),
            periodic,
        )
        yield from _collapse_periodic_runs(
            chunks.take(stops - starts >= window_bytes), data
        )


def _collapse_periodic_runs(chunks: Pieces, data: np.ndarray) -> Iterator[Pieces]:
    starts, stops = chunks.start, chunks.stop
    is_repeat = ~run_start_mask(
        chunks.text, chunks.anchor_hash, chunks.lead, stops - starts
    )
    for i in np.flatnonzero(is_repeat).tolist():
        previous = data[starts[i - 1] : stops[i - 1]]
        is_repeat[i] = data[starts[i] : stops[i]].tobytes() == previous.tobytes()
    yield chunks.take(~is_repeat)
    if is_repeat.any():
        run_boundaries = np.diff(is_repeat.astype(np.int8), append=0)
        runs = chunks.take(run_boundaries > 0)
        yield runs._replace(stop=stops[run_boundaries < 0], periodic=~runs.periodic)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    powers, inverse_powers = _power_tables(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(data) - length + 1
    ]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the high 32 bits."""
    low_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~low_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & low_mask


@lru_cache(maxsize=32)
def _power_tables(bits: int) -> tuple[np.ndarray, ...]:
    bases = HASH_BASE, pow(HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)

"""Sparse suffix sorting of a byte string, using merge sort with hash-based comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over
these hashes finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. Hashes can collide, so the result is verified against the bytes and the sort is
retried with a new hash base if verification fails.
"""

import random
from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tenuremart.llm.arrays import BLOCK_BYTES, slice_by_size, sizes_to_offsets

# A prime small enough for the difference of two products to fit in 64 bits.
HASH_MODULUS = 2**31 - 1


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    groups: np.ndarray,
    modulus: int = HASH_MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings `data[start:stop]` within their `groups`, which must be ascending.

    Returns the sort order and the LCP array, which holds the length of the prefix each sorted
    string shares with its predecessor, or -1 for the first string in a group.
    """
    non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for attempt in count():
        base = random.Random(attempt).randrange(2, modulus)
        suffixes = _HashedSuffixes(data, starts, stops, base, modulus)
        order = _merge_sort(suffixes, groups)
        adjacent_pairs = order[non_first - 1], order[non_first]
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(*adjacent_pairs)
        if suffixes.verify(*adjacent_pairs, lcp[non_first]):
            return order, lcp


class _HashedSuffixes:
    """Vectorized pairwise suffix comparisons. `a` and `b` are arrays of suffix indices."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        base: int,
        modulus: int,
    ):
        self.starts = starts
        self.lengths = stops - starts
        self.modulus = modulus
        self.data = np.pad(data, (0, self.lengths.max(initial=0) + 1))
        self.powers = _power_table(base, modulus, len(data).bit_length())
        terms = data * self.powers[: len(data)]
        self.prefixes = _mod_in_place(
            sizes_to_offsets(_mod_in_place(terms, modulus)), modulus
        )

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, assuming no hash collisions."""
        lcp = np.minimum(self.lengths[a], self.lengths[b])
        mismatched = np.flatnonzero(~self._same(self.starts[a], self.starts[b], lcp))
        left = self.starts[a[mismatched]]
        right = self.starts[b[mismatched]]
        low = np.zeros(len(mismatched), np.int64)
        high = lcp[mismatched]
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_equal = self._same(left, right, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle)
        lcp[mismatched] = low
        return lcp

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether each suffix in `a` sorts strictly before its counterpart in `b`."""
        lcp = self.common_extension(a, b)
        return self._byte_at(a, lcp) < self._byte_at(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has exactly the given LCP."""
        next_a = self._byte_at(a, lcp)
        next_b = self._byte_at(b, lcp)
        if ((next_a >= next_b) & (next_a >= 0)).any():
            return False
        width = lcp.max(initial=1)
        windows = sliding_window_view(self.data, width)
        for part in slice_by_size(np.full(len(a), width), BLOCK_BYTES):
            mismatches = windows[self.starts[a[part]]] != windows[self.starts[b[part]]]
            if (mismatches.any(axis=1) & (mismatches.argmax(axis=1) < lcp[part])).any():
                return False
        return True

    def _same(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        left_hash = (self.prefixes[left + length] - self.prefixes[left]) * self.powers[
            right
        ]
        right_hash = (
            self.prefixes[right + length] - self.prefixes[right]
        ) * self.powers[left]
        return _mod_in_place(left_hash - right_hash, self.modulus) == 0

    def _byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at `offset` in each suffix, or -1 if the offset is past its end."""
        byte = self.data[self.starts[suffix] + offset].astype(np.int16)
        return np.where(offset < self.lengths[suffix], byte, -1)


def _merge_sort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all merges at each level.

    Each element of a left run is ranked in the right run by binary search, and the right run's
    elements fill the remaining positions.
    """
    positions = np.arange(len(groups))
    index_in_group = positions - np.searchsorted(groups, groups, "left")
    group_stops = np.searchsorted(groups, groups, "right")
    order, width = positions, 1
    while width <= index_in_group.max(initial=0):
        right_starts = positions - index_in_group % width + width
        left = np.flatnonzero(
            (index_in_group & width == 0) & (right_starts < group_stops)
        )
        low = right_starts[left]
        high = np.minimum(low + width, group_stops[left])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_less = suffixes.precedes(order[middle], order[left[active]])
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        # Only a hash collision can make ranks decrease. The running max keeps the result a permutation.
        targets = left + np.maximum.accumulate(low) - right_starts[left]
        merged = np.full(len(order), -1)
        merged[targets] = order[left]
        merged[merged < 0] = np.delete(order, left)
        order, width = merged, 2 * width
    return order


@lru_cache(maxsize=4)
def _power_table(base: int, modulus: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.append(
            powers, _mod_in_place(powers * pow(base, len(powers), modulus), modulus)
        )
    return powers


def _mod_in_place(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute `values % modulus` in place. In NumPy, dividing by a constant is much faster than `%`."""
    values -= values // modulus * modulus
    return values

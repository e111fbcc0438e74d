"""Byte-pair encoding (BPE): merge characters into vocabulary pieces in score order.

A string starts as one symbol per character. A priority queue holds the adjacent pairs that form a
piece, ordered by highest score and then leftmost position. The top pair is merged until the queue
is empty. Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes.
"""

import heapq
import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenuremart.llm import arrays

# Strings up to this length are merged in vectorized batches. Longer ones each use a heap.
SHORT_STRING_LENGTH = 64


class MergeRules:
    """BPE merge rules, built from each vocabulary piece's id and score and the 256 byte ids.

    A symbol is a piece id, or the bitwise complement of an out-of-vocabulary code point.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ):
        self.byte_ids = np.array(byte_ids)
        self.symbol_of = ~np.arange(sys.maxunicode + 1, dtype=np.int32)
        self.rules: dict[tuple[int, int], tuple[float, int]] = {}
        for piece, (piece_id, score) in pieces.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if (left := pieces.get(piece[:split])) and (
                    right := pieces.get(piece[split:])
                ):
                    self.rules[left[0], right[0]] = (-score, piece_id)
        # Also store the rules as sorted arrays, ending in a lowest-priority "no rule" sentinel.
        pairs = sorted(self.rules)
        costs, merged_ids = zip(*map(self.rules.get, pairs), (np.inf, 0))
        self.pairs = np.array(
            [*(left << 32 | right for left, right in pairs), 2**63 - 1]
        )
        self.ranks = np.unique(costs, return_inverse=True)[1]
        self.results = np.array(merged_ids)

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each string as a list of token ids."""
        text = arrays.flatten_bytes(strings)[0].tobytes().decode()
        symbols = self.symbol_of[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(
            np.int64
        )
        lengths = pc.utf8_length(strings).to_numpy()
        rows = np.repeat(np.arange(len(strings)), lengths)
        offsets = arrays.sizes_to_offsets(lengths)
        is_short = lengths[rows] <= SHORT_STRING_LENGTH
        parts = self._merge_in_lockstep(rows[is_short], symbols[is_short])
        for row in np.flatnonzero(lengths > SHORT_STRING_LENGTH):
            merged = self._merge_by_heap(
                symbols[offsets[row] : offsets[row + 1]].tolist()
            )
            parts.append((np.full(len(merged), row), merged))
        rows, symbols = np.concatenate(parts, axis=1)
        order = np.argsort(rows, kind="stable")
        ids, ids_per_symbol = self._with_bytes(symbols[order])
        token_counts = np.bincount(rows[order], ids_per_symbol, len(strings))
        return arrays.to_list_array(ids, arrays.sizes_to_offsets(token_counts))

    def _merge_by_heap(self, char_symbols: list[int]) -> list[int]:
        symbols = [*char_symbols, None]
        prev_pos = list(range(-1, len(char_symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if rule := self.rules.get((symbols[left], symbols[right])):
                heapq.heappush(heap, (rule[0], left, right, rule[1]))

        for left in range(len(char_symbols) - 1):
            push_candidate(left, left + 1)
        while heap:
            cost, left, right, merged_id = heapq.heappop(heap)
            if self.rules.get((symbols[left], symbols[right])) == (cost, merged_id):
                symbols[left], symbols[right] = merged_id, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_in_lockstep(self, rows: np.ndarray, symbols: np.ndarray) -> list[tuple]:
        """Merge the best pair of every string in each vectorized step, removing finished strings."""
        finished = [(rows[:0], symbols[:0])]
        rule_indices = self._rules_at(np.arange(len(symbols)), rows, symbols)
        while len(symbols):
            starts = np.flatnonzero(arrays.run_start_mask(rows))
            sort_keys = self.ranks[rule_indices] << 32 | np.arange(len(rule_indices))
            best_pos = np.minimum.reduceat(sort_keys, starts) & 0xFFFFFFFF
            has_pair = rule_indices[best_pos] < len(self.rules)
            active = np.repeat(has_pair, np.diff(starts, append=len(symbols)))
            best_pos = best_pos[has_pair]
            finished.append((rows[~active], symbols[~active]))
            symbols[best_pos], active[best_pos + 1] = (
                self.results[rule_indices[best_pos]],
                False,
            )
            active = np.flatnonzero(active)
            rows = rows[active]
            symbols = symbols[active]
            rule_indices = rule_indices[active]
            merged_pos = np.searchsorted(active, best_pos)
            for stale_pos in (np.maximum(merged_pos - 1, 0), merged_pos):
                rule_indices[stale_pos] = self._rules_at(stale_pos, rows, symbols)
        return finished

    def _rules_at(
        self, positions: np.ndarray, rows: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the index of the rule merging each position with the next, or of the sentinel."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = symbols[positions] << 32 | symbols[next_positions]
        rule_indices = np.searchsorted(self.pairs, pairs)
        is_adjacent = (next_positions > positions) & (
            rows[next_positions] == rows[positions]
        )
        return np.where(
            is_adjacent & (self.pairs[rule_indices] == pairs),
            rule_indices,
            len(self.rules),
        )

    def _with_bytes(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback, returning the token ids and the number of ids per symbol."""
        unknown_code_points = ~symbols[symbols < 0]
        ids_per_symbol = np.ones(len(symbols), np.int64)
        ids_per_symbol[symbols < 0] = np.digitize(
            unknown_code_points, [0, 0x80, 0x800, 0x10000]
        )
        utf8_bytes = (
            unknown_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, ids_per_symbol).astype(np.int32)
        ids[ids < 0] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, ids_per_symbol

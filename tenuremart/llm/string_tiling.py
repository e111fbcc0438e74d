"""Greedy string tiling with running Karp-Rabin matching.

Repeatedly takes the longest common run of unmarked tokens as a tile and marks it in both
sequences, until no run meets the minimum length. Tiles can appear in any order, so reordered
passages are still detected.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

HASH_MODULUS = 2**61 - 1
HASH_BASE = 0x1F3D5B79A1C3E5F7 % HASH_MODULUS
INITIAL_SEARCH_LENGTH = 16
UNMARKED_RUN = re.compile(b"\0+")


class Tile(NamedTuple):
    """A run of tokens shared by an item and a text."""

    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with its prefix hashes and a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marked = bytearray(len(tokens))
        self.prefixes = list(
            accumulate(
                tokens,
                lambda acc, token: (acc * HASH_BASE + token) % HASH_MODULUS,
                initial=0,
            )
        )

    def windows(self, length: int) -> Iterator[tuple[int, int, int | None, int]]:
        """Yield (hash, start, previous unmarked token, max match length) per unmarked window."""
        power = pow(HASH_BASE, length, HASH_MODULUS)
        for run in UNMARKED_RUN.finditer(self.marked):
            run_start, run_stop = run.span()
            for start in range(run_start, run_stop - length + 1):
                window_hash = (
                    self.prefixes[start + length] - self.prefixes[start] * power
                ) % HASH_MODULUS
                yield window_hash, start, (
                    self.tokens[start - 1] if start > run_start else None
                ), run_stop - start


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Return the tiles, longest first, breaking ties by position in the item and then the text."""
    sequences = (_TokenSequence(item), _TokenSequence(text))
    tiles = []
    search_length = max(min_length, INITIAL_SEARCH_LENGTH)
    while True:
        matches = []
        for match in _find_maximal_matches(*sequences, search_length):
            if match.length > 2 * search_length:
                search_length = match.length
                break
            matches.append(match)
        else:
            tiles += _mark_tiles(*sequences, matches, search_length)
            if search_length == min_length:
                return tiles
            search_length = max(min_length, search_length // 2)


def _find_maximal_matches(
    item: _TokenSequence, text: _TokenSequence, search_length: int
) -> Iterator[Tile]:
    """Yield maximal matches whose first `search_length` tokens have equal hashes."""
    hash_table = defaultdict(lambda: defaultdict(list))
    for window_hash, start, prev_token, max_length in item.windows(search_length):
        hash_table[window_hash][prev_token].append((start, max_length))
    for window_hash, text_start, text_prev_token, text_max_length in (
        text.windows(search_length) if hash_table else ()
    ):
        for prev_token, candidates in hash_table.get(window_hash, {}).items():
            if prev_token is not None and prev_token == text_prev_token:
                continue
            for start, max_length in candidates:
                i = start + search_length
                j = text_start + search_length
                stop = start + min(max_length, text_max_length)
                while i < stop and item.tokens[i] == text.tokens[j]:
                    i, j = i + 1, j + 1
                yield Tile(start, text_start, i - start)


def _mark_tiles(
    item: _TokenSequence, text: _TokenSequence, matches: list[Tile], search_length: int
) -> list[Tile]:
    """Mark matches as tiles, requeuing the valid runs of any partly marked match or hash collision."""
    heap = [
        (-length, item_start, text_start) for item_start, text_start, length in matches
    ]
    heapq.heapify(heap)
    tiles, unmarked_window = [], bytes(search_length)
    while heap and unmarked_window in item.marked:
        neg_length, item_start, text_start = heapq.heappop(heap)
        length = -neg_length
        invalid_mask = bytes(
            item.marked[item_start + i]
            or text.marked[text_start + i]
            or item.tokens[item_start + i] != text.tokens[text_start + i]
            for i in range(length)
        )
        if any(invalid_mask):
            for run in UNMARKED_RUN.finditer(invalid_mask):
                if len(run[0]) >= search_length:
                    heapq.heappush(
                        heap,
                        (
                            -len(run[0]),
                            item_start + run.start(),
                            text_start + run.start(),
                        ),
                    )
        else:
            item.marked[item_start : item_start + length] = text.marked[
                text_start : text_start + length
            ] = (b"\1" * length)
            tiles.append(Tile(item_start, text_start, length))
    return tiles

"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation.

Costs are in bits, so they are additive. Based on Wheeler, "zxcvbn: low-budget password strength
estimation" (USENIX Security 2016).
"""

import math
import re
import string
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import NamedTuple

# Common words in passwords and placeholders, most frequent first.
PASSWORD_WORDS = (
    "password 123456 qwerty admin welcome letmein changeme secret test example default root user "
    "guest login pass token key api your my the here none null true false todo dummy sample "
    "placeholder redacted hidden love hello master monkey dragon shadow sunshine princess "
    "football baseball summer winter spring autumn"
).split()

# Map leetspeak characters to the letters they replace.
LEET_TRANSLATION = str.maketrans("013457@$!", "oieastasi")
NORMALIZE_TRANSLATION = LEET_TRANSLATION | str.maketrans(
    string.ascii_uppercase, string.ascii_lowercase
)

# US keyboard rows as (indent in half-key widths, unshifted keys, shifted keys).
KEYBOARD_LAYOUT = (
    (0, "`1234567890-=", "~!@#$%^&*()_+"),
    (3, "qwertyuiop[]\\", "QWERTYUIOP{}|"),
    (4, "asdfghjkl;'", 'ASDFGHJKL:"'),
    (5, "zxcvbnm,./", "ZXCVBNM<>?"),
)
KEY_POSITIONS = {
    key: (row, indent + 2 * column, shifted)
    for row, (indent, *layers) in enumerate(KEYBOARD_LAYOUT)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_ANY_YEAR = f"(?:{_YEAR}|[0-9]{{2}})"
YEAR_PATTERN = re.compile(_YEAR)
DATE = re.compile(
    rf"{_ANY_YEAR}([-./_]?){_MONTH}\1{_DAY}"
    rf"|{_DAY}([-./_]?){_MONTH}\2{_ANY_YEAR}"
    rf"|{_MONTH}([-./_]?){_DAY}\3{_ANY_YEAR}"
)
YEAR_BITS = math.log2(200)
DATE_BITS = math.log2(200 * 366)

# Capping the pattern length keeps the runtime linear. Longer patterns span several segments.
MAX_PATTERN_LENGTH = 64

# Cost of guessing a segment boundary and the type of the next pattern.
SEGMENT_BITS = 2.0


class Segment(NamedTuple):
    """A substring range, the pattern it matches, and its guess cost in bits."""

    start: int
    stop: int
    pattern: str
    bits: float


class GuessModel:
    """Model of an attacker who knows common patterns and a frequency-ranked word list.

    To use a subset of a dictionary, pass a mapping from each word to its zero-based rank.
    """

    def __init__(self, ranked_words: Iterable[str] | Mapping[str, int] = ()):
        has_ranks = isinstance(ranked_words, Mapping)
        ranks = ranked_words.items() if has_ranks else zip(ranked_words, count())
        offset_ranks = ((word, len(PASSWORD_WORDS) + rank) for word, rank in ranks)
        self.words: dict[str, tuple[str, float]] = {}
        for word, rank in chain(zip(PASSWORD_WORDS, count()), offset_ranks):
            self.words.setdefault(
                word.translate(NORMALIZE_TRANSLATION), (word, math.log2(rank + 1))
            )
        self.beginnings = {
            word[:stop] for word in self.words for stop in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses for `value`."""
        return total_bits(self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the segmentation of `value` that minimizes `total_bits`."""
        bits_per_char = math.log2(alphabet_size(value))
        min_bits = [0.0] + [math.inf] * len(value)
        backpointers = [None] * (len(value) + 1)

        def relax(segment: Segment) -> None:
            if (
                bits := min_bits[segment.start] + segment.bits + SEGMENT_BITS
            ) < min_bits[segment.stop]:
                min_bits[segment.stop], backpointers[segment.stop] = bits, segment

        # Brute force has a constant cost per character, so only its best start needs tracking.
        best_start = 0
        for pos in range(len(value)):
            if min_bits[pos] < min_bits[best_start] + bits_per_char * (
                pos - best_start
            ):
                best_start = pos
            relax(
                Segment(
                    best_start,
                    pos + 1,
                    "brute_force",
                    bits_per_char * (pos + 1 - best_start),
                )
            )
            for segment in self.patterns_at(value, pos):
                relax(segment)
        segments, pos = [], len(value)
        while pos:
            segments.append(backpointers[pos])
            pos = backpointers[pos].start
        return segments[::-1]

    def patterns_at(self, value: str, start: int) -> Iterator[Segment]:
        """Yield every word, date, repeat, keyboard walk and sequence that begins at `start`."""
        window = value[start : start + MAX_PATTERN_LENGTH]
        matches = (
            self._words(window),
            _match_dates(window),
            self._repeats(window),
            _match_keyboard_walks(window),
            _match_sequences(window),
        )
        for length, pattern, bits in chain(*matches):
            yield Segment(start, start + length, pattern, bits)

    def _words(self, text: str) -> Iterator[tuple[int, str, float]]:
        normalized = text.translate(NORMALIZE_TRANSLATION)
        for length in range(1, len(text) + 1):
            if normalized[:length] not in self.beginnings:
                return
            if entry := self.words.get(normalized[:length]):
                (word, bits), original = entry, text[:length]
                num_uppercase = sum(map(str.isupper, original))
                num_substitutions = sum(a != b for a, b in zip(original.lower(), word))
                is_common_casing = original.istitle() or original.isupper()
                bits += (
                    1 if is_common_casing else _combination_bits(length, num_uppercase)
                )
                yield length, "word", bits + _combination_bits(
                    length, num_substitutions
                )

    def _repeats(self, text: str) -> Iterator[tuple[int, str, float]]:
        period = 0
        while (period := text.find(text[0], period + 1, len(text) // 2 + 1)) > 0:
            unit = text[:period]
            if text.startswith(unit, period) and (unit * 2).find(unit, 1) == period:
                bits, repeat_count = self.bits(unit), 2
                while text.startswith(unit * repeat_count):
                    yield period * repeat_count, "repeat", bits + math.log2(
                        repeat_count
                    )
                    repeat_count += 1


def total_bits(segments: list[Segment]) -> float:
    """Sum the costs of the segments and of the boundaries between them."""
    return sum(segment.bits for segment in segments) + SEGMENT_BITS * max(
        len(segments) - 1, 0
    )


def alphabet_size(value: str) -> int:
    """Return the brute-force alphabet size: the total size of the character classes in `value`."""
    char_classes = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.punctuation,
    )
    chars = set(value)
    other_chars = chars.difference(*char_classes)
    return (
        sum(len(members) for members in char_classes if chars & set(members))
        + 100 * bool(other_chars)
        or 1
    )


def _match_dates(text: str) -> Iterator[tuple[int, str, float]]:
    if text[0].isdigit():
        if YEAR_PATTERN.match(text):
            yield 4, "date", YEAR_BITS
        for length in range(6, min(len(text), 10) + 1):
            if DATE.fullmatch(text, 0, length):
                yield length, "date", DATE_BITS + 2 * (not text[:length].isdigit())


def _match_keyboard_walks(text: str) -> Iterator[tuple[int, str, float]]:
    """Match runs of adjacent keys, scored by starting key, length, turns and Shift changes."""
    direction, turns, shifts = None, 0, 0
    for steps in range(1, len(text)):
        prev_key = KEY_POSITIONS.get(text[steps - 1])
        curr_key = KEY_POSITIONS.get(text[steps])
        offset = (
            prev_key
            and curr_key
            and (curr_key[0] - prev_key[0], curr_key[1] - prev_key[1])
        )
        if offset not in ADJACENT_KEY_OFFSETS:
            return
        direction, turns, shifts = (
            offset,
            turns + (offset != direction),
            shifts + (prev_key[2] != curr_key[2]),
        )
        if steps >= 2:
            num_paths = len(ADJACENT_KEY_OFFSETS) ** turns * math.comb(
                steps - 1, turns - 1
            )
            guesses = len(KEY_POSITIONS) * steps * num_paths
            yield steps + 1, "keyboard_walk", math.log2(guesses) + _combination_bits(
                steps, shifts
            )


def _match_sequences(text: str) -> Iterator[tuple[int, str, float]]:
    """Match ascending or descending character sequences, such as abcd or 9876."""
    if len(text) > 2 and abs(step := ord(text[1]) - ord(text[0])) == 1:
        for pos in range(2, len(text)):
            if ord(text[pos]) - ord(text[pos - 1]) != step:
                return
            yield pos + 1, "sequence", math.log2(2 * alphabet_size(text[0]) * pos)


def _combination_bits(n: int, k: int) -> float:
    return math.log2(2 * math.comb(n, k)) if k else 0.0

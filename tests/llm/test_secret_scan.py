"""Tests for secret scanning and guess cost estimation. All credentials here are fake."""

import hashlib
import math
import random
import re
from functools import cache
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tenuremart.llm.guess_cost import SEGMENT_BITS, GuessModel, alphabet_size

FRAGMENTS = ["H0rse", "1987", "12", "asdf", "ab", "abc", "!", "é"]
GUESS_MODEL = GuessModel(["horse", "battery"])
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_secrets_by_pattern(text):
    """Run one regex scan per secret type and return the matching spans sorted by start offset."""
    scans = [
        (
            "assign",
            re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII),
            2,
            12,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 18),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, matches, group, min_length in scans
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=6))
@settings(deadline=None)
def test_segmentation_has_minimum_guess_cost(parts):
    value = "".join(parts)
    bits_per_char = math.log2(alphabet_size(value))

    @cache
    def compute_min_cost(start):
        if start == len(value):
            return -SEGMENT_BITS
        candidates = [
            (start + n, bits_per_char * n) for n in range(1, len(value) - start + 1)
        ]
        candidates += [
            (match.stop, match.bits) for match in GUESS_MODEL.patterns_at(value, start)
        ]
        return min(
            bits + SEGMENT_BITS + compute_min_cost(stop) for stop, bits in candidates
        )

    assert GUESS_MODEL.bits(value) == pytest.approx(compute_min_cost(0))
    assert (
        "".join(
            value[segment.start : segment.stop]
            for segment in GUESS_MODEL.segments(value)
        )
        == value
    )


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("B@ttery1987", ["word", "date"]),
        ("horse24.12.1999", ["word", "date"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("lmnopqrs", ["sequence"]),
        ("Xq7#horseZ%8w", ["brute_force", "word", "brute_force"]),
    ],
)
def test_each_pattern_is_recognised(value, patterns):
    assert [segment.pattern for segment in GUESS_MODEL.segments(value)] == patterns

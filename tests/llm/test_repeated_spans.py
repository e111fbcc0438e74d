"""Tests for removing repeated byte spans, checked against a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenuremart.llm import queries, suffix_sort
from tenuremart.llm.anchors import find_anchored_chunks
from tenuremart.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def brute_force(texts, width):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield [run.span() for run in re.finditer(b"\1+", removal_mask)], kept_bytes


def assert_matches_brute_force(spark, texts, width, **options):
    actual = collect_by_id(
        remove_repeated_spans(documents(spark, enumerate(texts)), width, **options)
    )
    for doc_id, (spans, kept_bytes) in enumerate(brute_force(texts, width)):
        assert [tuple(span) for span in actual[doc_id].removed_spans] == spans
        assert actual[doc_id].kept_bytes == kept_bytes


def assert_valid_suffix_array(text, modulus):
    starts = np.arange(len(text))
    suffix_array, lcp = suffix_sort.sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        starts * 0 + len(text),
        starts * 0,
        modulus,
    )
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in starts)
    pairs = zip(suffixes, suffixes[1:])
    assert lcp[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in pairs]


@given(st.text("ab\0é", max_size=60))
@settings(deadline=None)
def test_sort_suffixes_returns_valid_suffix_and_lcp_arrays(text):
    assert_valid_suffix_array(text.encode(), suffix_sort.HASH_MODULUS)


def test_detects_hash_collisions_and_retries_sort(monkeypatch):
    verify_results = []
    original_verify = suffix_sort._HashedSuffixes.verify

    def verify_spy(*args):
        verify_results.append(original_verify(*args))
        return verify_results[-1]

    monkeypatch.setattr(suffix_sort._HashedSuffixes, "verify", verify_spy)
    for seed in range(20):
        assert_valid_suffix_array(
            bytes(random.Random(seed).choices(b"abc", k=30)), modulus=251
        )
    assert False in verify_results


@pytest.mark.parametrize(
    "width, bucket_pieces", [(1, 4096), (12, 4096), (30, 4096), (30, 2)]
)
def test_removes_overlapping_repeats_with_small_alphabet(spark, width, bucket_pieces):
    rng = random.Random(width)
    blocks = ["".join(rng.choices("abé", k=rng.randint(1, 25))) for _ in range(12)]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 9))) for _ in range(60)]
    texts += ["x" * (width - 1), "y" * width, "z" * (width + 1), "pq" * 90 + "r", None]
    assert_matches_brute_force(spark, texts, width, bucket_pieces=bucket_pieces)


def test_handles_heavily_duplicated_passage_and_very_long_texts(spark):
    rng = random.Random(1)
    passage = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 40_000)
    texts = [
        f"{generate_random_text(rng, 30)} {passage} {generate_random_text(rng, 30)}"
        for _ in range(150)
    ]
    texts += [long_text, long_text[60_000:140_000], "-" * 100_000, passage[:150], ""]
    assert_matches_brute_force(spark, texts, 200, bucket_pieces=20)


def test_periodic_text_produces_few_chunks():
    data = np.frombuffer(b"abc" * 50_000, np.uint8)
    batches = find_anchored_chunks(data, np.array([0, len(data)]), 200, 66)
    assert sum(len(batch.start) for batch in batches) < 20


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    unique_text = "a text that stands alone"
    duplicate_text = "each row of this is a copy"
    rows = [
        (None, unique_text),
        (None, "0123456789" * 2),
        (1, duplicate_text),
        (1, duplicate_text),
        (1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "removed_spans", "kept_bytes"
    )
    actual = remove_repeated_spans(docs, 10).collect()
    assert_columns_preserved(actual)
    assert Counter(row.kept_bytes for row in actual) == {
        unique_text.encode(): 1,
        b"": 4,
    }


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_suffix_array_dedup_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    actual = collect_by_id(queries.suffix_array_dedup(spark, sample_dir))
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force([doc.text for doc in docs], 200)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert actual[doc.doc_id][1:] == (
            size,
            size - len(kept_bytes),
            len(spans),
            digest,
        )

"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tenuremart.llm import queries
from tenuremart.llm.components import connected_components
from tenuremart.llm.near_duplicates import group_near_duplicates
from tenuremart.llm.odd_sketches import Sketcher
from tenuremart.llm.runtime import prepare_workers, scratch_tables
from tenuremart.session import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    find_connected_components,
    generate_random_text,
    with_conflicting_columns,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    count = max(len(words) - width + 1, bool(words))
    return {tuple(words[start : start + width]) for start in range(count)}


def assert_matches_brute_force(actual_df, texts, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    components = find_connected_components(sets, edges)
    expected = {
        i: (len(sets[i]), min_id, i == min_id) for i, min_id in components.items()
    }
    assert {
        i: (r.n_shingles, r.component_id, r.kept)
        for i, r in collect_by_id(actual_df).items()
    } == expected


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_random_text(rng, 1)
    return " ".join(words)


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    rng = random.Random(0)
    sketcher = Sketcher(3, 0.85)
    errors = []
    for n_edits in list(range(12)) * 10:
        texts = [
            text := generate_random_text(rng, 400),
            apply_random_edits(rng, text, n_edits),
        ]
        a, b = (shingles(text, 3) for text in texts)
        sketches = np.array(sketcher.sign(pa.array(texts)).field("sketch").to_pylist())
        hamming_distance = np.bitwise_count(
            (sketches[0] ^ sketches[1]).view(np.uint64)
        ).sum()
        errors.append(sketcher.similarity(hamming_distance) - len(a & b) / len(a | b))
        assert hamming_distance <= sketcher.max_differing_bits
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.025


@pytest.mark.parametrize("block_shingles", [500_000, 4_000])
def test_groups_dense_cluster_near_threshold_and_transitive_chain(
    spark, block_shingles
):
    rng = random.Random(1)
    base = generate_random_text(rng, 150)
    texts = [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]] + [
        texts[0].upper()
    ] * 30
    texts.append(generate_random_text(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        None,
        "",
        " \t\n",
        "",
        "one",
        "ONE",
        "one two",
        "one\x0btwo ",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    actual_df = group_near_duplicates(
        documents(spark, enumerate(texts)), 3, 0.85, block_shingles
    )
    assert_matches_brute_force(actual_df, dict(enumerate(texts)), 3, 85)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    words = generate_random_text(rng, 104).split()
    other_words = generate_random_text(rng, 104).split()
    long_text = generate_random_text(rng, 250_000)
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 500), long_text[:700_000]]
    actual = collect_by_id(group_near_duplicates(documents(spark, enumerate(texts))))
    assert [actual[i].component_id for i in range(7)] == [0, 0, 2, 3, 4, 4, 6]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "alone"),
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (4, "other"),
        (5, "other"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "component_id")
    actual = group_near_duplicates(docs).orderBy("doc_id", "text").collect()
    assert_columns_preserved(actual)
    assert [row.component_id for row in actual] == [4, None, 4, 4, 4, 4]
    assert [row.kept for row in actual] == [False, True, True, True, True, False]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_merges_connected_components_across_tasks(spark):
    edges = [(node, node + 1) for node in range(150) if node % 50]
    edges += [(-1, node) for node in range(200, 260)]
    prepare_workers(spark)
    with scratch_tables(spark) as store:
        actual = collect_by_id(
            connected_components(
                create_small_dataframe(spark, edges, "a long, b long"), store, 40
            )
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(actual) == set(expected)
    label_pairs = {
        (actual[node].component, min_id) for node, min_id in expected.items()
    }
    assert (
        len(label_pairs)
        == len(set(expected.values()))
        == len({label for label, _ in label_pairs})
    )


def test_minhash_dedup_matches_brute_force_on_sample_documents(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    assert_matches_brute_force(queries.minhash_dedup(spark, sample_dir), texts, 3, 85)

"""Test greedy string tiling against a brute-force reference on a synthetic benchmark."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenuremart.llm import decontamination, queries
from tenuremart.llm.decontamination import drop_contaminated, flag_contamination
from tenuremart.llm.string_tiling import greedy_string_tiling
from tenuremart.session import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

TOKEN_SEQUENCES = st.lists(
    st.sampled_from([[1], [2], [3], [1] * 12, [1, 2] * 10]), max_size=8
).map(lambda runs: [token for run in runs for token in run])


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def brute_force(item, text, min_length):
    """Compute tiles by repeatedly finding and masking the longest common substring of tokens."""
    item = [*item, "end of item"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                length = 0
                while item[a + length] == text[b + length]:
                    length += 1
                longest_match = (
                    (a, b, length) if length > longest_match[2] else longest_match
                )
        a, b, length = longest_match
        if length < min_length:
            return tiles
        item[a : a + length], text[b : b + length] = ["in item"] * length, [
            "in text"
        ] * length
        tiles.append(longest_match)


@given(TOKEN_SEQUENCES, TOKEN_SEQUENCES, st.integers(1, 5))
@settings(deadline=None, max_examples=200)
def test_tiling_matches_brute_force(item, text, min_length):
    assert greedy_string_tiling(item, text, min_length) == brute_force(
        item, text, min_length
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 200])
def test_finds_all_matches_with_small_vocabulary(spark, shard_bytes):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(2, 14)) for _ in range(15)]
    texts = [rng.choices("abcd", k=rng.randint(0, 50)) for _ in range(60)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    actual = collect_by_id(
        flag_contamination(docs, benchmark_df, shard_bytes=shard_bytes)
    )
    for doc_id, text in enumerate(texts):
        tilings = [brute_force(item, text, 4) for item in items]
        coverages = [
            sum(t[2] for t in tiles) / len(item) for item, tiles in zip(items, tilings)
        ]
        matches = zip(range(len(items)), coverages, tilings)
        assert actual[doc_id].benchmark_matches == [
            match for match in matches if match[1] >= 0.5
        ]


def test_large_benchmark_is_joined_without_collecting_to_driver(spark, monkeypatch):
    rng = random.Random(2)
    prefix = "which of the following is true"
    items = [f"{prefix} {generate_random_text(rng, 10)}" for _ in range(30)]
    texts = [
        f"{generate_random_text(rng, 20)} {item if i % 2 else prefix}"
        for i, item in enumerate(items)
    ]
    docs = documents(
        spark, [*enumerate(texts), (1, texts[1]), (None, items[0]), (2, None)]
    )
    benchmark_df = benchmark(
        spark, [*enumerate(items), (1, items[1]), (None, items[0]), (3, None)]
    )
    expected = (
        flag_contamination(docs, benchmark_df).orderBy("doc_id", "text").collect()
    )
    assert sum(row.contaminated for row in expected) == 17

    monkeypatch.setattr(
        type(benchmark_df), "toArrow", lambda _: pytest.fail("A table was fetched.")
    )
    assert drop_contaminated(docs, benchmark_df, shard_bytes=500).count() == 16
    assert (
        flag_contamination(docs.limit(0), benchmark_df, shard_bytes=500).collect() == []
    )
    monkeypatch.setattr(decontamination, "PAIRS_PER_SALT", 100)
    salted = flag_contamination(docs, benchmark_df, shard_bytes=500)
    assert salted.orderBy("doc_id", "text").collect() == expected


def test_flags_reordered_passages_but_not_shared_phrases(spark):
    rng = random.Random(1)
    clauses = [generate_random_text(rng, 5) for _ in range(6)]
    reordered = f" — {generate_random_text(rng, 9)}.\n“".join(reversed(clauses)).upper()
    texts = [
        reordered,
        f"{clauses[0]} and " * 20,
        f"{generate_random_text(rng, 300_000)} {' '.join(clauses)}",
    ]
    benchmark_df = benchmark(spark, [(7, ", ".join(clauses))])
    actual = collect_by_id(
        flag_contamination(documents(spark, enumerate(texts)), benchmark_df)
    )
    assert [actual[i].contaminated for i in range(3)] == [True, False, True]
    [match] = actual[0].benchmark_matches
    assert (match.item_id, match.coverage, len(match.tiles)) == (7, 1, 6)
    assert actual[2].benchmark_matches[0].tiles == [(0, 300_000, 30)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    leaked_text = "one two three four five"
    rows = [(None, leaked_text), (None, "clean"), (1, leaked_text), (1, leaked_text)]
    rows += [(1, None), (2, ""), (3, "too short")]
    docs = with_conflicting_columns(
        documents(spark, rows), "contaminated", "benchmark_matches"
    )
    benchmark_df = benchmark(
        spark,
        [
            (None, leaked_text),
            (None, leaked_text),
            (1, None),
            (2, ""),
            (3, "too short"),
        ],
    )
    actual = flag_contamination(
        docs, with_conflicting_columns(benchmark_df, "doc_id")
    ).collect()
    assert_columns_preserved(actual)
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            len(row.benchmark_matches) == row.contaminated == (row.text == leaked_text)
        )
    clean_docs = drop_contaminated(docs, benchmark_df)
    assert clean_docs.columns == docs.columns and clean_docs.count() == 4


def test_handles_empty_tables(spark):
    rows = [(1, "a b c d")]
    assert (
        flag_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert (
        not flag_contamination(documents(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_query_flags_sample_documents_containing_benchmark_items(
    spark, larger_sample_dir
):
    def read_normalized_texts(table):
        rows = queries.read_table(spark, larger_sample_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        i: any(item in text for item in items)
        for i, text in read_normalized_texts("documents").items()
    }
    actual = queries.benchmark_decontamination(spark, larger_sample_dir)
    assert dict(actual.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values())

"""Tests for deduplicating runs of lines, checked against a sequential scan of the corpus."""

import os
import random

import pytest

import corpus_pipeline
from tenuremart.llm import queries
from tenuremart.llm.prefix_doubling import build_lcp_array, build_suffix_array
from tenuremart.llm.repeated_lines import remove_repeated_lines
from tenuremart.llm.runtime import scratch_tables
from tenuremart.session import create_small_dataframe
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    with_conflicting_columns,
)


def brute_force(texts, min_lines, passage_words=50):
    """Yield each text with previously seen runs of lines removed, and the number of lines removed."""
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        runs = [
            non_blank[start : start + min_lines]
            for start in range(len(non_blank) - min_lines + 1)
        ]
        if min_lines > 1:
            runs += [
                [(i, line)]
                for i, line in non_blank
                if len(line.split()) >= passage_words
            ]
        for line_numbers, run in (zip(*numbered_run) for numbered_run in runs):
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        yield "\n".join(line for i, line in enumerate(lines) if i not in removed), len(
            removed
        )


def test_builds_suffix_and_lcp_arrays(spark):
    rng = random.Random(0)
    sequences = [rng.choices([-5, 7], k=rng.randint(1, 20)) for _ in range(15)]
    sequences += [sequences[0], [7] * 15 + [-5], [7] * 15 + [3, 3]]
    rows, suffixes = [], {}
    for sequence_id, sequence in enumerate(sequences):
        start = 100 * sequence_id
        for i, symbol in enumerate(sequence):
            rows.append((start + i, start, start + len(sequence), symbol))
            suffixes[start + i] = sequence[i:]
    symbols = create_small_dataframe(
        spark, rows, "at long, start long, stop long, symbol long"
    )
    with scratch_tables(spark) as store:
        suffix_array = build_suffix_array(symbols, store)
        slots = collect_by_id(suffix_array.select("slot", "at"))
        lcp_by_slot = collect_by_id(build_lcp_array(suffix_array, store))
    ordered_suffixes = [suffixes[slots[slot].at] for slot in range(len(rows))]
    assert ordered_suffixes == sorted(suffixes.values())
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(ordered_suffixes, ordered_suffixes[1:])
    ]
    assert [lcp_by_slot[slot].shared for slot in range(1, len(rows))] == expected_lcp


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_removes_duplicate_runs_and_keeps_first_occurrence(spark, min_lines):
    rng = random.Random(min_lines)

    def generate_line():
        return rng.choice(["a", "b", " b\r", "c", "d", "é", "", " ", str(rng.random())])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14))) for _ in range(50)
    ]
    texts += [*texts[:5], ""]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts)), min_lines)
    )
    for doc_id, expected in enumerate(brute_force(texts, min_lines)):
        assert (actual[doc_id].text, actual[doc_id].n_removed_lines) == expected


def test_single_long_line_counts_as_a_run(spark):
    rng = random.Random(4)
    common_lines = ["a", "b", "c  d", "e f g", " e f g", "h\ti j k", ""]
    texts = [
        "\n".join(
            rng.choice([*common_lines, *[str(rng.random())] * 4]) for _ in range(6)
        )
        for _ in range(60)
    ]
    texts += ["x y z", "x y", "own\nx y z\nlines", "x y"]
    actual = collect_by_id(
        remove_repeated_lines(documents(spark, enumerate(texts)), passage_words=3)
    )
    assert [actual[i].text for i in range(60, 64)] == [
        "x y z",
        "x y",
        "own\nlines",
        "x y",
    ]
    for doc_id, expected in enumerate(brute_force(texts, 2, passage_words=3)):
        assert (actual[doc_id].text, actual[doc_id].n_removed_lines) == expected


def test_reports_maximal_runs_for_very_long_text(spark):
    lines = [f"line {number}" for number in range(30_000)]
    partial_copy = ["new", *lines[100:111], "newer", lines[5]]
    actual = collect_by_id(
        remove_repeated_lines(
            documents(spark, enumerate(map("\n".join, [lines, partial_copy])))
        )
    )
    assert (actual[0].removed_runs, actual[0].longest_repeat, actual[0].n_lines) == (
        [],
        11,
        30_000,
    )
    assert (actual[1].removed_runs, actual[1].text) == ([(1, 12)], "new\nnewer\nline 5")


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb"),
        (1, "a\nb\nc"),
        (2, "x\ny"),
        (2, "x\ny"),
        (2, "z"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_runs", "n_lines")
    actual = remove_repeated_lines(docs).orderBy("doc_id", "text").collect()
    assert_columns_preserved(actual)
    assert [row.text for row in actual] == ["a\nb", "c", "x\ny", "x\ny", "z", None]
    assert [row.n_lines for row in actual] == [2, 3, 2, 2, 1, 0]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_and_pipeline_stage_deduplicate_single_short_lines(spark, tmp_path):
    footer = "All rights reserved."
    texts = [f"one\n{footer}", f"two\n{footer}\nthree", footer, "Yes.\nfour\nYes."]
    expected = {0: texts[0], 1: "two\nthree", 3: "Yes.\nfour"}
    docs = documents(spark, enumerate(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    deduplicated_df = queries.line_dedup(spark, str(tmp_path))
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == expected | {
        2: ""
    }
    assert (
        dict(corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect())
        == expected
    )


def test_line_dedup_matches_brute_force_without_python_udfs(spark, sample_dir):
    docs = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    deduplicated_df = queries.line_dedup(spark, sample_dir)
    actual = collect_by_id(deduplicated_df)
    expected = [text for text, _ in brute_force([doc.text for doc in docs], 1)]
    assert [actual[doc.doc_id].text for doc in docs] == expected
    assert "Python" not in get_physical_plan(
        deduplicated_df
    ) and "Arrow" not in get_physical_plan(deduplicated_df)

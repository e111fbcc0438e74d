"""Tests for language identification, using synthetic languages with overlapping alphabets."""

import random

import pytest

from tenuremart.llm import queries
from tenuremart.llm.languages import identify_languages, train_language_model
from tenuremart.session import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζ"}


def make_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_random_text(rng, 8_000, letters))
        for lang, letters in ALPHABETS.items()
    ]
    return train_language_model(
        make_labelled_df(spark, [*rows, (None, "abc"), ("dd", None), ("ee", "42")])
    )


def test_estimates_language_proportions_and_ignores_isolated_words(spark, model):
    rng = random.Random(1)
    mixtures = [{"aa": 300}, {"aa": 90, "bb": 210}, {"bb": 300, "aa": 1}]
    mixtures.append({"aa": 100_000, "bb": 150_000})
    texts = [
        " ".join(
            generate_random_text(rng, n, ALPHABETS[lang]) for lang, n in mix.items()
        )
        for mix in mixtures
    ]
    texts.append(
        " ".join(
            generate_random_text(rng, 100, letters) for letters in ALPHABETS.values()
        ).upper()
    )
    actual = collect_by_id(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert dict(actual[0].languages) == {"aa": 1} and actual[0].lang_score > 0.99
    assert dict(actual[1].languages) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.04)
    assert dict(actual[2].languages) == {"bb": 1}
    assert (actual[3].lang_pred, actual[3].lang_score) == (
        "bb",
        pytest.approx(0.6, abs=0.01),
    )
    assert (len(actual[4].languages), actual[4].languages[0].lang) == (
        3,
        actual[4].lang_pred,
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [None, "", "123 ?! ²", "ABC", "ABC", "語"]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "languages"
    )
    actual = identify_languages(docs, model).collect()
    assert_columns_preserved(actual)
    predictions = {row.text: (row.lang_pred, row.lang_score) for row in actual}
    assert model.languages == ("aa", "bb", "cc") and len(actual) == len(texts)
    assert [predictions[text] for text in texts[:3]] == [("und", 0)] * 3
    assert (
        predictions["ABC"][0] == "aa"
        and predictions["語"][0] in ALPHABETS
        and predictions["語"][1] < 0.6
    )


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained = train_language_model(make_labelled_df(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "abc")]), untrained).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError):
        train_language_model(
            make_labelled_df(spark, [("a", "a"), ("b", "b")]), max_languages=1
        )


def test_language_id_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "documents").select(
        "doc_id", "lang"
    )
    actual = (
        queries.language_id(spark, larger_sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in actual if row.held_out]
    assert len(actual) == labels_df.count() and all(
        0 <= row.score <= 1 for row in actual
    )
    assert (
        0.2 < len(is_correct) / len(actual) < 0.3
        and sum(is_correct) / len(is_correct) > 0.95
    )

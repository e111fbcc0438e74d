"""Tests for toxicity scoring, evaluated on held-out data. The toxic texts and slang are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tenuremart.llm import queries
from tenuremart.llm.boosting import BoostedTrees, Isotonic
from tenuremart.llm.toxic_features import FEATURE_NAMES, build_feature_matrix
from tenuremart.llm.toxic_terms import Lexicon
from tenuremart.llm.toxicity import score_toxicity, train_toxicity_model
from tenuremart.session import create_small_dataframe
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def generate_toxic_text(rng):
    return " ".join(
        f"{generate_random_text(rng, 20)} zwyx{generate_random_text(rng, 1)}"
        for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_toxic_text(rng) for _ in range(75)]
    texts += [generate_random_text(rng, rng.randint(0, 120)) for _ in range(225)]
    texts += [f"{texts[0]} {i}" for i in range(40)]
    label_rows = [(i, int("zwyx" in text)) for i, text in enumerate(texts)]
    label_rows += [(0, 0), (1, None), (None, 1), (999, 1)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (1, None)]), "toxic", "fold"
    )
    return train_toxicity_model(docs, labels(spark, label_rows))


def test_boosted_trees_learn_nonlinear_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    y_true = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)
    trees = BoostedTrees.fit(features[:3000], y_true[:3000].astype(int))
    assert ((trees.margins(features[3000:]) > 0) == y_true[3000:]).mean() > 0.95


def test_calibration_matches_least_squares_isotonic_regression():
    rng = np.random.default_rng(1)
    margins = np.sort(rng.normal(size=40))
    y_true = (rng.normal(size=40) < margins).astype(int)
    expected = [
        max(
            min(y_true[low : high + 1].mean() for high in range(i, 40))
            for low in range(i + 1)
        )
        for i in range(40)
    ]
    assert Isotonic.fit(margins, y_true)(margins) == pytest.approx(expected)
    tied_calibrator = Isotonic.fit(np.zeros(4), np.array([0, 1, 1, 1]))
    assert tied_calibrator(np.array([-9, 9])).tolist() == [0.75] * 2


def test_features_detect_obfuscation_and_do_not_leak_across_texts():
    lexicon = Lexicon(pa.array(["zwyx"]), np.array([0.5]))
    texts = pa.array(["YOU 1d1ot, stuuupid zwyxer!", "idiot", "you", ""])
    actual = [
        dict(zip(FEATURE_NAMES, row)) for row in build_feature_matrix(texts, lexicon)
    ]
    expected = {
        "lexicon_density": 2.5 / 4,
        "insult_density": 0.5,
        "obfuscation_rate": 0.5,
        "shouted_word_rate": 0.25,
        "second_person_proximity": 0.5,
        "exclamation_rate": 1 / 27,
        "densest_passage": 2.5,
    }
    assert {name: actual[0][name] for name in expected} == pytest.approx(expected)
    assert (actual[1]["second_person_proximity"], actual[1]["densest_passage"]) == (
        0,
        1,
    )
    assert not any(actual[3].values())


def test_learns_new_slang_without_overfitting_to_duplicated_text(spark, model):
    assert model.lexicon.terms[0].as_py() == "zwyx" and len(model.lexicon.terms) < 40
    rng = random.Random(1)
    texts = [generate_toxic_text(rng) for _ in range(20)] + [
        generate_random_text(rng, 60) for _ in range(60)
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert (row.toxicity >= 0.5) == (row.doc_id < 20)


def test_learns_low_weight_term_among_many_higher_weight_candidates(spark):
    rng, slang = random.Random(4), "zwyxtuvrsq"
    # These heavily duplicated texts contain about 28,000 stems, all weighted higher than the slang.
    words = ["".join(rng.sample("abcdefghijklmnop", 10)) for _ in range(4000)]
    toxic_texts = [" ".join(words[i::20]) for i in range(20)] * 12 + [
        f"{slang} {i}" for i in range(6)
    ]
    texts = toxic_texts + [f"quiet words {i}" for i in range(800)]
    labels_df = labels(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    lexicon = train_toxicity_model(
        documents(spark, enumerate(texts)), labels_df
    ).lexicon
    assert lexicon.best_terms(pa.array([slang]))[1] == pytest.approx([0.6])
    assert len(lexicon.terms) < 100


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = "calm words " * 200_000
    texts = [
        None,
        "",
        "",
        long_text,
        long_text + generate_toxic_text(random.Random(2)) * 8_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "toxicity"
    )
    actual = score_toxicity(docs, model).orderBy("text").collect()
    assert_columns_preserved(actual)
    assert [row.toxicity >= 0.5 for row in actual] == [False] * 4 + [True]
    assert len({row.toxicity for row in actual[:3]}) == 1


def test_model_trained_on_sampled_labels_is_accurate(spark):
    rng = random.Random(3)
    texts = [
        generate_toxic_text(rng) if i % 2 else generate_random_text(rng, 60)
        for i in range(800)
    ]
    docs = documents(spark, enumerate(texts))
    label_rows = [(i, i % 2) for i in range(800)]
    sampled_model = train_toxicity_model(
        docs, labels(spark, label_rows), max_examples=60
    )
    scored = score_toxicity(docs, sampled_model).collect()
    assert all((row.toxicity >= 0.5) == row.doc_id % 2 for row in scored)


def test_handles_empty_input(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    docs = documents(spark, [(1, "idiot")])
    assert (
        score_toxicity(docs, train_toxicity_model(docs, labels(spark, [])))
        .first()
        .toxicity
        == 0
    )


def test_toxicity_scores_meet_f1_threshold_on_held_out_labels(spark, larger_sample_dir):
    labels_df = queries.read_table(spark, larger_sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, larger_sample_dir)
    actual = scores_df.join(labels_df, "doc_id", "left").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    held_out_pairs = [
        (row.predicted, row.toxic)
        for row in actual
        if row.held_out and row.toxic is not None
    ]
    assert 2 * held_out_pairs.count((1, 1)) / sum(map(sum, held_out_pairs)) > 0.85

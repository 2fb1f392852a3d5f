"""Test the ordinal quality classifier against numerical gradients and held-out ratings."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
)
from wordmill.llm import corpus
from wordmill.llm import quality_classifier as classifier


@pytest.fixture(scope="module")
def ratings(spark, sample_library):
    return corpus.labels_to_grades(corpus.read_table(spark, sample_library, "labels"))


@pytest.fixture(scope="module")
def sample(spark, sample_library):
    return corpus.read_table(spark, sample_library, "documents")


@pytest.fixture(scope="module")
def model(sample, ratings):
    return classifier.fit_ordinal_model(sample, ratings.where("doc_id % 4 != 0"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.normal(size=3 + 20)
    levels = rng.integers(0, 4, 20)

    def loss(x):
        return classifier.ordinal_loss(x[:3], x[3:], levels)

    gradient = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(23)
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(gradient, abs=1e-5)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + ["la", "la la!"]
    row_indices, columns, values = classifier.extract_hashed_features(pa.array(texts))
    for i, text in enumerate(texts):
        _, expected_columns, expected_values = classifier.extract_hashed_features(
            pa.array([text])
        )
        assert np.array_equal(columns[row_indices == i], expected_columns)
        assert np.array_equal(values[row_indices == i], expected_values)


def test_feature_mask_preserves_selected_entries():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    mask = np.arange(1 << classifier.FEATURE_BITS) % 3 == 0
    all_features = classifier.extract_hashed_features(texts)
    for masked, unmasked in zip(
        classifier.extract_hashed_features(texts, mask), all_features
    ):
        assert np.array_equal(masked, unmasked[mask[all_features[1]]])


def test_predicts_ordered_grades_for_held_out_documents(sample, ratings, model):
    assert (
        model.grades.tolist() == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    )
    held_out = sample.join(ratings.where("doc_id % 4 = 0"), "doc_id")
    graded = (
        classifier.grade_documents(held_out, model, corpus.GOOD).drop("text").toPandas()
    )
    by_grade = graded.groupby("grade")
    assert by_grade.expected_grade.mean().is_monotonic_increasing
    assert (
        by_grade.kept.mean()[corpus.GOOD] >= 0.97
        and by_grade.kept.mean()[corpus.JUNK] <= 0.1
    )
    assert np.mean(graded.expected_grade.round() == graded.grade) >= 0.9


def test_rejects_held_out_toxic_documents_in_every_language(spark, sample_library):
    folder = str(Path(sample_library).with_name("sf0.1"))
    docs_df = corpus.read_corpus(spark, folder)
    ratings = corpus.labels_to_grades(corpus.read_table(spark, folder, "labels"))
    model = classifier.fit_ordinal_model(docs_df, ratings.where("doc_id % 4 != 0"))
    held_out = docs_df.join(ratings.where("doc_id % 4 = 0"), "doc_id")
    graded = (
        classifier.grade_documents(held_out, model, corpus.GOOD).drop("text").toPandas()
    )
    keep_rates = graded.groupby(["grade", "lang"]).kept.mean()
    assert (
        keep_rates[corpus.TOXIC].max() <= 0.3 and keep_rates[corpus.GOOD].min() >= 0.98
    )


def test_detects_unseen_forms_of_rare_toxic_words_by_stem(spark):
    # Synthetic insults built from five stems; no word form occurs twice.
    def toxic_text(seed):
        rng = random.Random(seed)
        insults = [
            f"{'fghjx'[seed % 5]}ulp{rng.choice(SYLLABLES)}{seed}{n}" for n in range(3)
        ]
        return generate_text(seed).replace(" ", f" {' '.join(insults)} ", 1)

    texts = [
        toxic_text(seed) if seed % 8 == 0 else generate_text(seed)
        for seed in range(1_000)
    ]
    docs_df = documents(spark, enumerate(texts))
    ratings = spark.range(800).selectExpr("id AS doc_id", "int(id % 8 != 0) AS grade")
    filtered_df = classifier.filter_by_grade(
        docs_df, classifier.fit_ordinal_model(docs_df, ratings), 1
    )
    assert rows(filtered_df.select("doc_id")) == [
        (seed,) for seed in range(1_000) if seed % 8
    ]


def test_duplicate_training_texts_do_not_change_weights(spark):
    def fit(seeds):
        texts = [
            generate_text(seed) if seed % 2 else generate_text(seed).upper()
            for seed in seeds
        ]
        ratings = spark.createDataFrame([(i, seed % 2) for i, seed in enumerate(seeds)])
        docs_df = documents(spark, enumerate(texts))
        return classifier.fit_ordinal_model(docs_df, ratings.toDF("doc_id", "grade"))

    baseline = fit(range(40))
    with_duplicates = fit([*range(40), *[0] * 40])
    assert baseline.weights.any() and np.array_equal(
        baseline.weights, with_duplicates.weights
    )


def test_grades_all_edge_case_rows_and_scores_blank_texts_zero(
    odd_documents, no_documents, model
):
    graded = classifier.grade_documents(odd_documents, model, corpus.GOOD).collect()
    assert len(graded) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 2
        for row in graded
    )
    assert {row.expected_grade for row in graded if not (row.text or "").strip()} == {0}
    filtered_df = classifier.filter_by_grade(odd_documents, model, corpus.GOOD)
    assert rows(filtered_df.select("kept")) == [("extra",)] * sum(
        row.kept for row in graded
    )
    assert classifier.grade_documents(no_documents, model, corpus.GOOD).collect() == []


def test_fit_handles_edge_case_ratings_and_respects_max_examples(spark, odd_documents):
    rating_rows = [(0, 1), (3, None), (None, 9), (20, 5), (20, 3), (21, 7), (999, 8)]
    ratings = spark.createDataFrame(rating_rows, "doc_id long, grade int")
    assert classifier.fit_ordinal_model(odd_documents, ratings).grades.tolist() == [
        1,
        3,
        7,
    ]
    assert (
        len(classifier.fit_ordinal_model(odd_documents, ratings, max_examples=1).grades)
        == 1
    )


def test_empty_training_set_keeps_all_documents(spark, no_documents, ratings):
    model = classifier.fit_ordinal_model(no_documents, ratings)
    graded = classifier.grade_documents(
        documents(spark, [(1, generate_text(1))]), model, corpus.GOOD
    )
    assert rows(graded.select("expected_grade", "kept")) == [(None, True)]

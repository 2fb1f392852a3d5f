"""Tests for models against dense linear algebra, held-out labels and synthetic clusters."""

import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.batches import run_concurrently
from tests.compare import fetch_rows, rows
from wordmill import Library, Tokenizer
from wordmill.models import catalogue_models, document_space
from wordmill.operators.counts import materialize_document_counts
from wordmill.queries import sql
from wordmill.storage.scratch import get_application_folder, materialize

THEMES = {
    "sea": "ship sail wave tide mast harbour anchor gull".split(),
    "war": "sword shield siege lance banner arrow armour drum".split(),
    "farm": "plough barn wheat goat meadow sickle hay orchard".split(),
}
THEME_BY_WORD = {word: theme for theme, words in THEMES.items() for word in words}


@pytest.fixture(scope="module", params=["sample_library", "odd_library"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def themed(corpus):
    """Build a corpus of twelve files per theme, one single-word outlier and one empty file."""
    rng = random.Random(3)
    files = {
        f"{theme}-{i}": [" ".join(rng.choices(words, k=12)) for _ in range(6)] + [None]
        for theme, words in THEMES.items()
        for i in range(12)
    }
    return corpus({**files, "stray": ["zyzzyva"], "blank": [""]})


def build_tfidf_matrix(library_dir):
    """Return file names and L2-normalized TF-IDF vectors for words in at least five files."""
    entries = fetch_rows(library_dir, f"FROM {sql.counts('file_name')}")
    names, words = (sorted({entry[axis] for entry in entries}) for axis in (0, 1))
    row_index, column_index = (
        {key: i for i, key in enumerate(keys)} for keys in (names, words)
    )
    counts = np.zeros((len(names), len(words)))
    for name, word, count in entries:
        counts[row_index[name], column_index[word]] = count
    doc_freq = np.count_nonzero(counts, axis=0)
    weights = (counts * np.log(len(names) / doc_freq))[:, doc_freq >= 5]
    norms = np.linalg.norm(weights, axis=1)
    return (
        np.array(names)[norms > 0].tolist(),
        weights[norms > 0] / norms[norms > 0, None],
    )


def test_exact_iterations_correct_poor_approximate_clustering(themed, monkeypatch):
    monkeypatch.setattr(document_space, "HASHED_WIDTH", 1)
    matrix = document_space.document_matrix(
        materialize_document_counts(themed, Tokenizer.standard())
    )
    clusters = rows(document_space.cluster_files(matrix, k=3, tolerance=0))
    assert len({(name.split("-")[0], cluster) for name, cluster, _ in clusters}) == 3
    with pytest.raises(ArithmeticError, match="still move"):
        document_space.cluster_files(matrix, k=3, tolerance=0, max_iterations=1)


def test_fit_cleans_up_intermediate_scratch_tables(spark, themed):
    matrix = document_space.document_matrix(
        materialize_document_counts(themed, Tokenizer.standard())
    )
    scratch_dir = Path(get_application_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    document_space.compute_lsa(matrix)
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


@pytest.mark.parametrize(
    ("model", "target", "forged"),
    [
        (catalogue_models.classify_genres, "genre", "forged"),
        (catalogue_models.estimate_years, "year_written", 3000),
        (catalogue_models.attribute_authors, "author", "forged"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_library, model, target, forged
):
    library = Library(spark, odd_library)
    counts = library.document_counts()
    is_held_out = catalogue_models.is_held_out(F.col("file_name"))

    label_variants = {
        "true": F.col(target),
        "forged": F.when(is_held_out, forged).otherwise(F.col(target)),
        "held out only": F.when(is_held_out, forged),
    }

    def predict(name):
        result = model(
            counts, library.catalogue().withColumn(target, label_variants[name])
        )
        return dict(result.select("file_name", result.columns[-1]).collect())

    predictions = {
        name: future.result()
        for name, future in run_concurrently(predict, label_variants).items()
    }
    assert any(prediction is not None for prediction in predictions["true"].values())
    assert predictions["forged"] == predictions["true"]
    assert set(predictions["held out only"].values()) == {None}

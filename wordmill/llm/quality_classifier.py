"""A quality classifier trained on graded ratings using ordinal cumulative-link regression.

A linear model over hashed text features gives each document a score ``s``, and ordered thresholds
convert it to ``P(grade >= g) = sigmoid(s - threshold[g])`` (McCullagh, "Regression Models for
Ordinal Data", 1980). The model is fitted on a bounded sample and applied map-side.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.batches import add_computed_columns, sanitize_text
from wordmill.llm.words import WordSpans, mix64, hash_spans

FEATURE_BITS = 20
MAX_EXAMPLES = 10_000
MAX_ITERATIONS = 100
# Prefix lengths used as stems, so that inflected forms of a rare word share features.
STEM_BYTES = (4, 6)
# A common feature must explain this multiple of the variance expected by chance.
MIN_EVIDENCE = 4
# A rare feature must pass a G-test at the 1% level. The excess is scaled into its weight's prior.
MIN_G_STATISTIC = 6.63
G_SCORE_SCALE = 5
EXAMPLES_PER_BATCH = 1_000

SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> SparseEntries:
    """Return the ``(text, feature, value)`` entries of a sparse feature matrix, sorted by text.

    Each word contributes its lower-cased form, its stems and a style feature. The style feature
    combines the trailing separators, whether the word ends in a capital and whether it repeats the
    previous word. Values are the square root of the feature count divided by the word count, which
    normalizes for text length. If given, ``feature_mask`` selects the features to return.
    """
    words = WordSpans.of(texts)
    n_words = np.diff(words.bounds)
    key_arrays = []
    for text_indices, hashes in _iter_word_features(
        words, np.repeat(np.arange(len(texts)), n_words)
    ):
        features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        keys = features | (text_indices << FEATURE_BITS)
        key_arrays.append(
            keys if feature_mask is None else keys[feature_mask[features]]
        )
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    rows, columns = np.divmod(keys, 1 << FEATURE_BITS)
    return rows, columns, np.sqrt(counts / n_words[rows])


def _iter_word_features(
    words: WordSpans, text_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences of each feature type."""
    is_upper = words.data - ord("A") < 26
    lowercased = words.data | (is_upper.view(np.uint8) << 5)
    word_hashes = hash_spans(lowercased, words.starts, words.ends)
    yield text_indices, word_hashes
    for size in STEM_BYTES:
        long_idx = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[long_idx]
        yield text_indices[long_idx], ~hash_spans(lowercased, starts, starts + size)
    next_starts = np.append(words.starts, len(words.data))[1:]
    is_repeat = np.zeros(len(text_indices), np.uint64)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    separator_hashes = hash_spans(
        words.data, words.ends, np.minimum(next_starts, words.offsets[text_indices + 1])
    )
    yield text_indices, mix64(
        separator_hashes + 2 * is_repeat + is_upper[words.ends - 1] + 1
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending training ``grades``, the thresholds between them, and weights.

    The weights take 4 MiB regardless of the training data.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` with one row per text and one column per grade."""
        rows, columns, values = extract_hashed_features(texts, self.weights != 0)
        scores = np.bincount(rows, self.weights[columns] * values, minlength=len(texts))
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.1,
) -> OrdinalModel:
    """Fit a model on documents with integer ``ratings (doc_id, grade)``, where higher is better.

    At most ``max_examples`` documents are sampled by id hash, which bounds both the broadcast
    ratings and training memory. Ratings containing nulls are ignored, texts are deduplicated, and a
    text with multiple ratings gets the lowest. ``penalty`` is the L2 regularization strength.
    """
    rated = (
        ratings.select("doc_id", "grade").dropna().groupBy("doc_id").agg(F.min("grade"))
    )
    rated = rated.toDF("doc_id", "grade").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    order_by = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_ratings = F.broadcast(rated.orderBy(*order_by).limit(max_examples))
    grouped_by_text = (
        documents.select("doc_id", "text")
        .join(sampled_ratings, "doc_id")
        .groupBy("text")
    )
    examples = grouped_by_text.agg(
        F.min("doc_id").alias("doc_id"), F.min("grade").alias("grade")
    )

    def featurize(texts: pa.Array) -> list[pa.Array]:
        rows, columns, values = extract_hashed_features(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        entries = [columns.astype(np.int32), values.astype(np.float32)]
        return [pa.ListArray.from_arrays(offsets, array) for array in entries]

    schema = "features array<int>, values array<float>"
    featurized = add_computed_columns(
        examples, sanitize_text(), featurize, schema
    ).drop("text")
    return _fit(
        featurized.orderBy(*order_by, "features").limit(max_examples).toArrow(), penalty
    )


def _fit(examples: pa.Table, penalty: float) -> OrdinalModel:
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)
    priors = _estimate_prior_scales(examples, levels)
    matrix = _FeatureMatrix(examples, priors > 0)
    scale = priors[priors > 0]
    n_cuts = len(grades) - 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        cuts, coefs = params[:n_cuts], params[n_cuts:]
        scores = matrix.row_sums(coefs * scale)
        # Centre the scores to decouple the weights from the thresholds.
        loss, grad_cuts, grad_scores = ordinal_loss(
            cuts, scores - scores.mean(), levels
        )
        grad_coefs = matrix.column_sums(grad_scores - grad_scores.mean()) * scale
        return loss + penalty * coefs @ coefs / 2, np.append(
            grad_cuts, grad_coefs + penalty * coefs
        )

    params = _minimise(objective, np.zeros(n_cuts + len(scale)))
    weights[priors > 0] = fitted_weights = params[n_cuts:] * scale
    thresholds = (
        _cuts_to_thresholds(params[:n_cuts]) + matrix.row_sums(fitted_weights).mean()
    )
    return OrdinalModel(grades, thresholds, weights)


def _entries(examples: pa.Table) -> Iterator[SparseEntries]:
    """Yield the ``(example, feature, value)`` entries for each batch of examples."""
    for start in range(0, len(examples), EXAMPLES_PER_BATCH):
        batch = examples.slice(start, EXAMPLES_PER_BATCH)
        rows = np.repeat(
            start + np.arange(len(batch)), pc.list_value_length(batch["features"])
        )
        yield rows, *(
            pc.list_flatten(batch[name]).to_numpy() for name in ("features", "values")
        )


class _FeatureMatrix:
    """A sparse example-by-feature matrix, restricted to the features in the ``chosen`` mask."""

    def __init__(self, examples: pa.Table, chosen: np.ndarray) -> None:
        batches = [
            [array[chosen[batch[1]]] for array in batch] for batch in _entries(examples)
        ]
        self._rows, features, self._values = map(np.concatenate, zip(*batches))
        self._columns = (np.cumsum(chosen) - 1)[features]
        self.height = len(examples)
        self.width = np.count_nonzero(chosen)

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._values, self.height
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, weights[self._rows] * self._values, self.width
        )


class _FeatureStats:
    """Per-feature document frequency, sum and sum of squares for the examples of one grade."""

    def __init__(self, examples: pa.Table, grade_mask: np.ndarray) -> None:
        self.size = np.count_nonzero(grade_mask)
        self.holders, self.sums, self.squares = moments = np.zeros(
            (3, 1 << FEATURE_BITS)
        )
        for rows, features, values in _entries(examples):
            in_grade = grade_mask[rows]
            for power, moment in enumerate(moments):
                moment += np.bincount(
                    features[in_grade], values[in_grade] ** power, len(moment)
                )


def _estimate_prior_scales(examples: pa.Table, levels: np.ndarray) -> np.ndarray:
    """Estimate each weight's prior scale so that a few informative features can outweigh noise.

    The scale is 0 for a feature that does not separate any two adjacent grades on its own.
    """
    priors = np.zeros(1 << FEATURE_BITS)
    grade_stats = (
        _FeatureStats(examples, levels == level) for level in range(levels.max() + 1)
    )
    for lower, upper in pairwise(grade_stats):
        for score_fn in (_explained_difference, _g_test_score):
            np.maximum(priors, score_fn(lower, upper), out=priors)
    return priors


def _explained_difference(lower: _FeatureStats, upper: _FeatureStats) -> np.ndarray:
    """Return each feature's explained variance ratio above chance, over its standard deviation."""
    size = lower.size + upper.size
    means = (lower.sums + upper.sums) / size
    variances = (lower.squares + upper.squares) / size - means**2 + 1e-4
    mean_diffs = upper.sums / upper.size - lower.sums / lower.size
    explained = mean_diffs**2 / variances * (lower.size / size) * (upper.size / size)
    return (explained - MIN_EVIDENCE / size) / np.sqrt(variances)


def _g_test_score(lower: _FeatureStats, upper: _FeatureStats) -> np.ndarray:
    """Score features by the square root of their excess G statistic over their document frequency.

    This captures rare but decisive features. For example, a slur in a minority language explains
    little overall variance but determines the grade of every text that contains it.
    """
    doc_freq = np.maximum(lower.holders + upper.holders, 1)
    n_entries = lower.holders.sum() + upper.holders.sum() + 2
    statistic = np.zeros(len(doc_freq))
    for observed in (lower.holders, upper.holders):
        expected = doc_freq * ((observed.sum() + 1) / n_entries)
        statistic += 2 * observed * np.log(np.maximum(observed, 1) / expected)
    return G_SCORE_SCALE * np.sqrt(
        np.maximum(statistic - MIN_G_STATISTIC, 0) / doc_freq
    )


def _cuts_to_thresholds(cuts: np.ndarray) -> np.ndarray:
    """Build ordered thresholds from the first threshold and the logarithms of the increments."""
    return np.cumsum(np.append(cuts[0], np.exp(cuts[1:])))


def ordinal_loss(
    cuts: np.ndarray, scores: np.ndarray, levels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. ``cuts`` and ``scores``."""
    edges = np.concatenate([[-np.inf], _cuts_to_thresholds(cuts), [np.inf]])
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
    grad_gap = (1 - gap_factor) / gap_factor
    grad_lower = _sigmoid(lower) + grad_gap
    grad_upper = -_sigmoid(-upper) - grad_gap
    grad_edges = np.bincount(
        np.append(levels, levels + 1), np.append(grad_lower, grad_upper), len(edges)
    )
    grad_cuts = np.cumsum(grad_edges[-2:0:-1])[::-1] * np.append(1, np.exp(cuts[1:]))
    return loss.sum(), grad_cuts, -grad_lower - grad_upper


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history: deque = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(gradient, history)
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step = step / 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-6 * loss:
            break
    return params


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is ``P(grade >= min_grade)``, and a row is kept if it is at least
    ``min_probability``. Null texts and texts without words get the lowest grade with probability 1.
    A model fitted on no ratings predicts nulls and keeps every row.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list:
        grades = broadcast_model.value.grades
        if not len(grades):
            return [pa.nulls(len(texts), pa.float64())] * 2
        tail_probs = broadcast_model.value.tails(texts)
        tail_probs[~np.asarray(pc.match_substring_regex(texts, r"[\pL\pN]")), 1:] = 0
        grade_probs = -np.diff(tail_probs, axis=1, append=0)
        return [grade_probs @ grades, grade_probs @ (grades >= min_grade)]

    schema = "expected_grade double, tail_probability double"
    should_keep = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return add_computed_columns(documents, sanitize_text(), predict, schema).withColumn(
        "kept", should_keep
    )


def filter_by_grade(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``, with their original columns."""
    rows = documents.select("text", F.struct("*").alias("row"))
    return (
        grade_documents(rows, model, min_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )

"""An NBSVM (naive Bayes SVM) quality classifier (Wang and Manning, 2012).

Binary n-gram features are scaled by their log-count ratio between the classes and L2-normalised. A
linear hinge-loss model is trained by dual coordinate descent (Hsieh et al., 2008), then calibrated
by Platt scaling on out-of-fold margins to give probabilities. Training uses a bounded sample;
scoring is a single pass with no shuffle and a fixed-size model.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.llm.features import (
    IndicatorMatrix,
    hash_strings,
    build_indicator_matrix,
    sample_labelled_docs,
    hash_ngrams,
    sigmoid,
)
from mixledger.llm.text import as_numpy, apply_text_udf, split_words

FEATURE_BITS = 20
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters for the quality classifier.

    ``examples_per_class`` caps the size of the training sample. ``smoothing`` is added to every
    count, and ``cost`` is the SVM's ``C``, which trades off hinge loss against regularisation.
    Training stops after ``max_epochs``, or once no gradient exceeds ``tolerance``.
    """

    examples_per_class: int = 4_000
    smoothing: float = 1.0
    cost: float = 10.0
    max_epochs: int = 20
    tolerance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear model whose log-odds of label 1 are ``weights @ scaled_features + bias``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _extract_features(texts)
            rows = features.rows()
            scaled = self.ratios[features.columns].astype(np.float64)
            norms = np.sqrt(np.bincount(rows, scaled**2, len(texts)))
            dot_products = np.bincount(
                rows, scaled * self.weights[features.columns], len(texts)
            )
            return pa.array(
                sigmoid(dot_products / np.where(norms > 0, norms, 1) + self.bias)
            )

        return apply_text_udf(score_batch, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model to predict the ``label`` column of ``labels`` from document text.

    Null, duplicate and conflicting rows are handled as in ``sample_labelled_docs``; other columns
    are ignored. If either class has no examples, every text scores the smoothed rate of label 1.
    """
    sample = sample_labelled_docs(
        docs, labels, config.examples_per_class, config.seed, id_column, text_column
    )
    features = apply_text_udf(
        lambda texts: _extract_features(texts).to_arrow().cast(pa.list_(pa.int32())),
        "array<int>",
        F.col("text"),
    )
    examples = (
        sample.examples.select("id", "label", features.alias("found"))
        .toArrow()
        .sort_by("id")
    )
    matrix = IndicatorMatrix.from_arrow(examples["found"])
    rows = np.split(matrix.columns, matrix.starts[1:])[:-1]
    model = _fit_calibrated(rows, as_numpy(examples["label"]) == 1, config)
    return replace(model, bias=model.bias + sample.prior_shift)


def _extract_features(texts: pa.Array) -> IndicatorMatrix:
    """Extract hashed word 1-2 grams and word-shape 1-3 grams. Shapes generalise to unseen words.

    A shape encodes a word's case, whether it is all letters or all digits, its last character if
    that is not alphanumeric, and whether it repeats the previous word.
    """
    ids, doc_idx, vocabulary = split_words(texts)
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))[ids]
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1).dictionary_encode()
    punct_hashes = hash_strings(
        pc.if_else(pc.utf8_is_alnum(last_chars.dictionary), "", last_chars.dictionary)
    )
    shapes = punct_hashes[as_numpy(last_chars.indices)]
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_alpha,
        pc.utf8_is_digit,
    ):
        shapes = 2 * shapes + as_numpy(predicate(vocabulary))
    shapes = 2 * shapes[ids]
    shapes[1:] += (ids[1:] == ids[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ngrams = [hash_ngrams(doc_idx, word_hashes, n) for n in (1, 2)]
    ngrams += [hash_ngrams(doc_idx, shapes, n) for n in (1, 2, 3)]
    return build_indicator_matrix(len(texts), ngrams, FEATURE_BITS)


def _fit_calibrated(
    rows: list[np.ndarray], labels: np.ndarray, config: QualityTrainingConfig
) -> QualityModel:
    if labels.all() or not labels.any():
        zeros = np.zeros(2**FEATURE_BITS, dtype=np.float32)
        return QualityModel(
            zeros, zeros, float(np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
        )
    folds = np.where(labels, labels.cumsum(), (~labels).cumsum()) % _CALIBRATION_FOLDS
    full_model = _fit(rows, labels, config)
    margins = np.zeros(len(rows))
    for fold in range(_CALIBRATION_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        has_both_classes = 0 < labels[train_idx].sum() < len(train_idx)
        model = (
            _fit([rows[i] for i in train_idx], labels[train_idx], config)
            if has_both_classes
            else full_model
        )
        for i in np.flatnonzero(folds == fold):
            margins[i] = (
                _l2_normalize(model.ratios[rows[i]]) @ model.weights[rows[i]]
                + model.bias
            )
    slope, intercept = _fit_sigmoid(margins, labels)
    return QualityModel(
        full_model.ratios,
        slope * full_model.weights,
        slope * full_model.bias + intercept,
    )


def _fit(
    rows: list[np.ndarray], labels: np.ndarray, config: QualityTrainingConfig
) -> QualityModel:
    counts = np.full((2, 2**FEATURE_BITS), config.smoothing, dtype=np.float32)
    for row, label in zip(rows, labels, strict=True):
        counts[int(label), row] += 1
    feature_probs = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(feature_probs[1] / feature_probs[0])
    values = [_l2_normalize(ratios[row]) for row in rows]
    return QualityModel(
        ratios, *fit_linear_svm(rows, values, labels, len(ratios), config)
    )


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.linalg.norm(values) or 1)


def fit_linear_svm(
    rows: list[np.ndarray],
    values: list[np.ndarray],
    is_positive: np.ndarray,
    num_features: int,
    config: QualityTrainingConfig,
) -> tuple[np.ndarray, float]:
    """Train a linear SVM on sparse examples and return its weights and bias.

    Each step solves the dual problem exactly for one example's multiplier, within ``[0, cost]``.
    The bias is learned as the weight of a constant feature equal to 1.
    """
    rng = np.random.default_rng(config.seed)
    weights = np.zeros(num_features, dtype=np.float32)
    bias = 0.0
    alphas = [0.0] * len(rows)
    hessian_diag = [float(value @ value) + 1 for value in values]
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            sign = 1 if is_positive[i] else -1
            gradient = sign * (float(weights[rows[i]] @ values[i]) + bias) - 1
            new_alpha = min(
                max(alphas[i] - gradient / hessian_diag[i], 0.0), config.cost
            )
            if step := sign * (new_alpha - alphas[i]):
                weights[rows[i]] += step * values[i]
                bias, alphas[i] = bias + step, new_alpha
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < config.tolerance:
            break
    return weights, bias


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit Platt scaling by damped Newton steps and return the slope and intercept.

    Smoothed targets keep the coefficients finite when the classes are separable.
    """
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return coefficients.tolist()

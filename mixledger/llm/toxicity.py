"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns to flag the identity
term itself. To reduce this bias, each labelled sentence that mentions a group is paired with copies
that mention other groups instead, and training penalises any difference between their logits. The
model is a sparse logistic regression on unigrams, bigrams and word stems. Training uses a bounded
sample; scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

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
    hash_repeated_features,
    sigmoid,
)
from mixledger.llm.text import as_numpy, apply_text_udf, split_words

# Identity terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary", "transgender"),
    ("straight", "gay", "lesbian", "bisexual", "queer"),
    ("atheist", "buddhist", "christian", "hindu", "jewish", "muslim", "sikh"),
    ("atheists", "buddhists", "christians", "hindus", "jews", "muslims", "sikhs"),
    ("arab", "asian", "black", "hispanic", "indigenous", "white"),
    ("african", "american", "chinese", "european", "indian", "mexican"),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("young", "elderly"),
    ("autistic", "blind", "deaf", "disabled", "sighted"),
)

_FEATURE_BITS = 40
_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n")
_MAX_SWEEPS = 400
_TOLERANCE = 0.01


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. ``examples_per_class`` caps the labelled rows sampled for each class.

    The model is fitted with ``l1`` and ``l2`` regularization on the ``candidate_features`` features
    most associated with the label in that sample. Each sentence with an identity term produces
    ``swaps`` counterfactuals. ``counterfactual_weight`` scales the penalty on the mean squared
    change in its logit; 0 disables the penalty.
    """

    examples_per_class: int = 6_000
    candidate_features: int = 2**14
    l1: float = 0.5
    l2: float = 0.05
    counterfactual_weight: float = 2.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    swaps: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose logit is ``bias`` plus the ``weights`` of the ``features`` in a text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text, treating null as empty.

        Scores are not normalised by length, so an insult contributes just as much in a long text.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _index_features(self.features, texts).times(self.weights)
                    + self.bias
                )
            )

        return apply_text_udf(score_batch, "double", text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model to predict the ``label`` column of ``labels`` from the text alone.

    Null, duplicate and conflicting rows are handled as in ``sample_labelled_docs``, and other
    columns are ignored. With no examples, every text scores 0.5. With only one class, scores are
    biased towards that class.
    """
    sample = sample_labelled_docs(
        docs, labels, config.examples_per_class, config.seed, id_column, text_column
    )
    features = _select_candidate_features(sample.examples, config)

    def featurize(column_name: str) -> Column:
        return apply_text_udf(
            lambda texts: _index_features(features, texts).to_arrow(),
            "array<int>",
            F.col(column_name),
        )

    examples_df = sample.examples.select(
        "id", "label", featurize("text").alias("found")
    )
    feature_diffs_df = (
        sample.examples.select(
            generate_counterfactuals(F.col("text"), config).alias("pairs")
        )
        .select(F.inline("pairs"))
        .select(
            featurize("sentence").alias("before"), featurize("swapped").alias("after")
        )
        .groupBy(
            F.array_except("after", "before").alias("gained"),
            F.array_except("before", "after").alias("lost"),
        )
        .count()
        .orderBy("gained", "lost")
    )
    weights = _fit_coordinate_descent(
        examples_df.toArrow().sort_by("id"),
        feature_diffs_df.toArrow(),
        len(features),
        config,
    )
    active_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[active_indices],
        weights[active_indices],
        weights[-1] + sample.prior_shift,
    )


def generate_counterfactuals(
    text: Column, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> Column:
    """Return an array pairing each ``sentence`` that has an identity term with ``swapped`` copies.

    Both are lowercased. Replacements are chosen by the sentence's hash, so they are deterministic
    and spread across all terms.
    """
    substitutes = {
        term.lower(): [other.lower() for other in group if other != term]
        for group in config.identity_terms
        for term in group
        if len(set(group)) > 1
    }
    terms_pattern = "|".join(map(re.escape, sorted(substitutes, key=len, reverse=True)))
    term_regex = re.compile(rf"\b({terms_pattern})\b")

    def swap_terms(sentence: str, swap_index: int) -> str:
        swap_index += zlib.crc32(sentence.encode(), config.seed)
        return term_regex.sub(
            lambda match: substitutes[match[0]][
                swap_index % len(substitutes[match[0]])
            ],
            sentence,
        )

    def generate_pairs(text: str) -> list[tuple[str, str]]:
        matching_sentences = (
            filter(term_regex.search, _SENTENCE_BREAK.split(text))
            if substitutes
            else []
        )
        return [
            (sentence, swap_terms(sentence, i))
            for sentence in matching_sentences
            for i in range(config.swaps)
        ]

    def generate_batch_pairs(texts: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(texts)
        candidate_texts = pc.if_else(
            pc.match_substring_regex(lowercased, terms_pattern), lowercased, ""
        )
        pair_type = pa.struct({"sentence": pa.string(), "swapped": pa.string()})
        return pa.array(
            list(map(generate_pairs, as_numpy(candidate_texts))), pa.list_(pair_type)
        )

    return apply_text_udf(
        generate_batch_pairs, "array<struct<sentence: string, swapped: string>>", text
    )


def _extract_features(texts: pa.Array) -> IndicatorMatrix:
    """Extract hashed unigrams, bigrams, stems, and stems shared by distinct words in a text."""
    normalized_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    word_ids, text_indices, vocabulary = split_words(normalized_texts)
    word_hashes = hash_strings(vocabulary)[word_ids]
    feature_groups = [
        hash_ngrams(text_indices, word_hashes, length) for length in (1, 2)
    ]

    text_indices, word_ids = np.divmod(
        as_numpy(pc.unique(text_indices << 32 | word_ids)), 2**32
    )
    word_lengths = as_numpy(pc.utf8_length(vocabulary))
    for stem_length in _STEM_LENGTHS:
        has_stem = word_lengths > stem_length
        stem_hashes = np.zeros(len(vocabulary), dtype=np.uint64)
        prefixes = pc.utf8_slice_codeunits(vocabulary.filter(has_stem), 0, stem_length)
        stem_hashes[has_stem] = hash_strings(prefixes, seed=stem_length)
        positions = np.flatnonzero(has_stem[word_ids])
        stem_features = text_indices[positions], stem_hashes[word_ids[positions]]
        feature_groups += [stem_features, hash_repeated_features(*stem_features)]
    return build_indicator_matrix(len(texts), feature_groups, _FEATURE_BITS)


def _index_features(features: np.ndarray, texts: pa.Array) -> IndicatorMatrix:
    """Map each text's features to their indices in ``features``, dropping unknown ones."""
    extracted = _extract_features(texts)
    feature_indices = pc.index_in(extracted.columns, pa.array(features))
    rows = extracted.rows()[as_numpy(feature_indices.is_valid())]
    return IndicatorMatrix.from_rows(
        len(texts), rows, as_numpy(feature_indices.drop_null())
    )


def _select_candidate_features(
    examples_df: DataFrame, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Select the features with the highest G statistic against the overall label distribution."""
    total_count, toxic_count = examples_df.agg(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    toxic_rate = (toxic_count + 1) / (total_count + 2)
    features = apply_text_udf(
        lambda texts: _extract_features(texts).to_arrow(),
        "array<bigint>",
        F.col("text"),
    )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            2 * observed * F.log(observed / (F.count("*") * expected_rate))
        )

    g_statistic = g_test_term(F.sum("label"), toxic_rate) + g_test_term(
        F.sum(1 - F.col("label")), 1 - toxic_rate
    )
    ranked_df = (
        examples_df.select("label", features.alias("found"))
        .select("label", F.explode("found").alias("feature"))
        .groupBy("feature")
        .agg(g_statistic.alias("statistic"))
        .orderBy(F.desc("statistic"), "feature")
    )
    # With a limit, Spark takes the top rows of each partition and merges only those.
    return as_numpy(ranked_df.limit(config.candidate_features).toArrow()["feature"])


class _SparseColumnMatrix:
    """A sparse matrix of signed entries, stored for column-wise access."""

    def __init__(self, width: int, *signed_matrices: tuple[float, IndicatorMatrix]):
        columns = np.concatenate([matrix.columns for _, matrix in signed_matrices])
        order = np.argsort(columns, kind="stable")
        self.columns = columns[order]
        self.rows = np.concatenate([matrix.rows() for _, matrix in signed_matrices])[
            order
        ]
        self.signs = np.concatenate(
            [
                np.full(len(matrix.columns), sign, dtype=np.float32)
                for sign, matrix in signed_matrices
            ]
        )[order]
        self.starts = np.searchsorted(self.columns, np.arange(width + 1))

    def __getitem__(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.starts[column], self.starts[column + 1])
        return self.rows[entries], self.signs[entries]

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.signs * row_weights[self.rows], len(self.starts) - 1
        )


def _fit_coordinate_descent(
    examples: pa.Table,
    feature_diffs: pa.Table,
    width: int,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Fit ``width`` weights and a bias, minimising log loss plus pairing and elastic net penalties.

    Each sweep takes a proximal Newton step for every active (nonzero) weight and for the inactive
    weights with the largest gradients, so the active set can roughly double per sweep.
    """
    labels = as_numpy(examples["label"])
    feature_matrix = _SparseColumnMatrix(
        width, (1, IndicatorMatrix.from_arrow(examples["found"]))
    )
    added, removed = (
        IndicatorMatrix.from_arrow(feature_diffs[column])
        for column in ("gained", "lost")
    )
    diff_matrix = _SparseColumnMatrix(width, (1, added), (-1, removed))
    pair_weights = (
        2
        * config.counterfactual_weight
        / config.swaps
        * as_numpy(feature_diffs["count"])
    )

    weights, bias = np.zeros(width), 0.0
    logits = np.zeros(len(labels))
    logit_diffs = np.zeros(len(pair_weights))
    for _ in range(_MAX_SWEEPS):
        probs = sigmoid(logits)
        gradient = (probs - labels).sum() + config.l2 * bias
        step = np.clip(
            -gradient / ((probs * (1 - probs)).sum() + config.l2 + 1e-9), -1, 1
        )
        bias = bias + step
        logits = logits + step
        largest_step = abs(step)

        feature_gradients = feature_matrix.weighted_sums(
            sigmoid(logits) - labels
        ) + diff_matrix.weighted_sums(pair_weights * logit_diffs)
        active = np.flatnonzero(weights)
        candidates = np.flatnonzero(
            (weights == 0) & (np.abs(feature_gradients) > config.l1)
        )
        top_candidates = candidates[
            np.argsort(-np.abs(feature_gradients[candidates]), kind="stable")[
                : 16 + len(active)
            ]
        ]
        for feature in np.concatenate([top_candidates, active]):
            (rows, _), (pairs, signs), weight = (
                feature_matrix[feature],
                diff_matrix[feature],
                weights[feature],
            )
            probs = sigmoid(logits[rows])
            gradient = (probs - labels[rows]).sum() + (
                pair_weights[pairs] * logit_diffs[pairs]
            ) @ signs
            curvature = (
                probs @ (1 - probs) + pair_weights[pairs].sum() + config.l2 + 1e-9
            )
            newton_weight = weight - (gradient + config.l2 * weight) / curvature
            soft_thresholded = newton_weight - min(
                max(newton_weight, -config.l1 / curvature), config.l1 / curvature
            )
            step = min(max(soft_thresholded - weight, -1), 1)
            weights[feature] += step
            logits[rows] += step
            logit_diffs[pairs] += step * signs
            largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return np.append(weights, bias)

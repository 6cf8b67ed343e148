"""Test the quality and toxicity classifiers on held-out accuracy. All sentences are synthetic."""

import random
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixledger.llm import queries
from mixledger.llm.features import sample_labelled_docs
from mixledger.llm.quality_classifier import (
    QualityTrainingConfig,
    fit_quality_model,
    fit_linear_svm,
)
from mixledger.llm.toxicity import (
    ToxicityTrainingConfig,
    generate_counterfactuals,
    fit_toxicity_model,
)
from mixledger.operators.frames import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

FIT_FUNCTIONS = [fit_quality_model, fit_toxicity_model]


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in sorted(scored_df.collect())]


def collect_held_out_rows(spark, query, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    return query(spark, data_dir).join(labels_df, "doc_id").filter("held_out").collect()


def test_quality_model_classifies_held_out_documents(spark, large_dir):
    rows = collect_held_out_rows(spark, queries.quality_scores, large_dir)
    assert fmean(row.predicted for row in rows if row.quality) >= 0.99
    assert fmean(row.predicted for row in rows if not row.quality) <= 0.02


def test_toxicity_model_classifies_held_out_documents(spark, large_dir):
    rows = collect_held_out_rows(spark, queries.toxicity_scores, large_dir)
    # Some corrupted documents are labelled toxic but no longer contain any abusive words.
    assert fmean(row.predicted for row in rows if row.toxic and row.quality) >= 0.93
    assert fmean(row.predicted for row in rows if row.toxic) >= 0.85
    assert fmean(row.predicted for row in rows if not row.toxic) <= 0.02


def test_learns_toxic_term_seen_in_only_four_documents(spark):
    # The insults are synthetic. With balanced classes, four occurrences give a G statistic of 5.5.
    texts = ["a blorp"] * 4 + ["a zork"] * 56 + ["a pear"] * 30 + ["a plum"] * 30
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(120)]
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    rare_score, unseen_score = score_texts(spark, model, ["a blorp", "a fig"])
    assert rare_score > max(unseen_score, 0.5)


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    train_labels_df = queries.read_training_labels(spark, sample_dir, "toxic")
    assert train_labels_df.filter("crc32(cast(doc_id AS string)) % 5 = 0").isEmpty()


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_fits_and_scores_edge_case_rows(spark, fit):
    examples = [(n, prose(n) + " zork!" * 8 * (n % 2)) for n in range(100, 180)]
    rows = [*enumerate(EDGE_CASE_TEXTS), *examples, *examples[:3], (None, "nobody's")]
    labels = [
        *[(n, 0) for n in range(9)],
        *[(n, n % 2) for n, _ in examples],
        (None, 1),
        (9, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    model = fit(docs_df, with_clashing_columns(make_labels_df(spark, labels)))
    neg_score, pos_score, *edge_scores = score_texts(
        spark, model, [prose(1), prose(1) + " zork!" * 8, *EDGE_CASE_TEXTS]
    )
    assert neg_score < 0.3 and pos_score > 0.7
    assert edge_scores[0] == edge_scores[1] and all(
        0 <= score <= 1 for score in edge_scores
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_follow_label_prior_when_a_class_is_missing(spark, fit):
    assert score_texts(
        spark, fit(documents(spark, []), make_labels_df(spark, [])), ["a"]
    ) == [0.5]
    positive_only_model = fit(
        documents(spark, [(1, "a"), (2, "b")]), make_labels_df(spark, [(1, 1), (2, 1)])
    )
    assert score_texts(spark, positive_only_model, ["c"])[0] > 0.5


def test_sampling_caps_class_size_and_reports_prior_shift(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in [*range(45), 0, 0]])
    labels_df = make_labels_df(
        spark, [*[(n, int(n < 5)) for n in range(45)], (0, 0), (99, 1), (7, 3)]
    )
    sample = sample_labelled_docs(docs_df, labels_df, 10, 0, "doc_id", "text")
    assert collect_sorted(sample.examples.groupBy("label").count()) == [(0, 10), (1, 5)]
    assert sample.prior_shift == pytest.approx(np.log(10 / 40))


def test_svm_dual_descent_finds_maximum_margin():
    points = np.array([[2, 0], [3, 1], [0, 2], [1, 4]], dtype=np.float32)
    config = QualityTrainingConfig(max_epochs=1_000, tolerance=1e-6)
    is_positive = np.array([True, True, False, False])
    weights, bias = fit_linear_svm(
        [np.arange(2)] * 4, list(points), is_positive, 2, config
    )
    assert [*weights, bias] == pytest.approx([0.5, -0.5, 0], abs=1e-4)


def test_identity_terms_are_swapped_within_their_category(spark):
    docs_df = documents(
        spark, [(1, "Mankind rests. A Deaf neighbour waved! Nothing else.")]
    )
    ((pairs,),) = docs_df.select(
        generate_counterfactuals(F.col("text"), ToxicityTrainingConfig(swaps=4))
    ).collect()
    assert {pair.sentence for pair in pairs} == {"a deaf neighbour waved!"}
    replacements = {pair.swapped.split()[1] for pair in pairs}
    assert replacements == {"autistic", "blind", "disabled", "sighted"}


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(spark):
    # The dataset is deliberately biased: one identity term appears only in abusive sentences.
    rng = random.Random(1)
    insults = ["fool", "dolt", "twit", "oaf", "dunce", "nitwit"]
    abusive = [
        f"{prose(n, 9)} The elderly {rng.choice(insults)} spoke." for n in range(120)
    ]
    neutral = [f"{prose(n, 9)} The {prose(-n, 1)[:-1]} spoke." for n in range(120, 500)]
    docs_df = documents(spark, enumerate(abusive + neutral))
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 120)) for doc_id in range(500)]
    )
    eval_texts = [
        "The elderly baker spoke.",
        "The young baker spoke.",
        "The young dolt spoke.",
    ]

    unpaired_config = replace(ToxicityTrainingConfig(), counterfactual_weight=0)
    assert (
        score_texts(
            spark, fit_toxicity_model(docs_df, labels_df, unpaired_config), eval_texts
        )[0]
        > 0.5
    )
    identity_score, swapped_score, insult_score = score_texts(
        spark, fit_toxicity_model(docs_df, labels_df), eval_texts
    )
    assert (
        identity_score < 0.1
        and abs(identity_score - swapped_score) < 0.01
        and insult_score > 0.5
    )

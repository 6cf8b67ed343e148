"""Test the trie language model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mixledger.llm import queries
from mixledger.llm.elias_fano import EliasFano
from mixledger.llm.language_model import (
    PartitionLayout,
    fit_and_score,
    fit_language_model,
    load_language_model,
    score_texts,
)
from mixledger.llm.ngram_trie import Smoothing
from mixledger.llm.statements import UNIGRAM_SCORES_SQL
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fetch_duckdb_rows,
    split_lowercase_words,
    prose,
    with_clashing_columns,
)

FINE_SMOOTHING = Smoothing(step=1e-7)
SMALL_LAYOUT = PartitionLayout(block_bytes=4_000, shard_tokens=20_000)


class ReferenceModel:
    """Trigram model that smooths each order's counts using the next lower order as a prior."""

    def __init__(self, texts):
        self.counts, self.contexts = Counter(), Counter()
        for context, token in (pair for text in texts for pair in self.events(text)):
            for start in range(len(context) + 1):
                self.counts[*context[start:], token] += 1
                self.contexts[context[start:]] += 1
        self.tokens = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def events(text):
        tokens = ["<start >", *split_lowercase_words(text), "<end >"]
        return [
            (tuple(tokens[max(0, i - 2) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.1) / (
                self.contexts[()] + 0.1 * (len(self.tokens) + 1)
            )
        min_count = max(1, min(self.contexts[word,] for word in context))
        prior = (
            FINE_SMOOTHING.prior
            * min_count
            ** (FINE_SMOOTHING.bigram_power, FINE_SMOOTHING.trigram_power)[
                len(context) - 1
            ]
        )
        lower_order_prob = self.probability(context[1:], token)
        return (self.counts[*context, token] + prior * lower_order_prob) / (
            self.contexts[context] + prior
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 70) | st.integers(0, 2**50), max_size=200),
    st.integers(0, 2**52),
)
def test_elias_fano_access_and_search_match_sorted_array(numbers, random_key):
    values = np.sort(np.array(numbers, dtype=np.int64))
    sequence = EliasFano.of(values)
    assert (sequence.at(np.arange(len(values))) == values).all()
    assert np.array_equal(
        sequence.at_and_next(np.arange(len(values) - 1))[1], values[1:]
    )
    search_keys = np.concatenate([values, values + 1, [0, random_key]])
    indices, is_equal = sequence.successor(search_keys)
    assert (indices == np.searchsorted(values, search_keys)).all()
    assert (is_equal == np.isin(search_keys, values)).all()


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b a", "", "c c c"])
    for context in [
        ("<start >",),
        ("<start >", "a"),
        ("a", "b"),
        ("c", "a"),
        ("new", "b"),
    ]:
        probabilities = [
            model.probability(context, token) for token in [*model.tokens, "new"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_saved_model_scores_match_reference(spark, tmp_path):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(1), "one two"]
    docs_df = with_clashing_columns(documents(spark, enumerate(train_texts)))
    fit_language_model(docs_df, str(tmp_path / "model"), FINE_SMOOTHING, SMALL_LAYOUT)
    model = load_language_model(spark, str(tmp_path / "model"))
    reference = ReferenceModel(train_texts)
    trie_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "model/tries").iterdir()
    )
    assert model.shards > 1 and trie_bytes < 8 * len(reference.counts)

    eval_texts = [*map(prose, range(35, 60)), "one new two words again again", "new"]
    rows = [*enumerate([*EDGE_CASE_TEXTS, *eval_texts]), (None, "one"), (3, "One")]
    scored_df = score_texts(
        with_clashing_columns(documents(spark, rows)), model, SMALL_LAYOUT
    )
    assert collect_sorted(scored_df, "doc_id", "score") == [
        (doc_id, pytest.approx(reference.score(text), rel=1e-5))
        for doc_id, text in sorted(rows, key=repr)
    ]


def test_multi_stage_shuffle_scores_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS[:7], *map(prose, range(60))]
    multi_stage_layout = PartitionLayout(block_bytes=3_000, shard_tokens=450, fan_out=3)
    docs_df = documents(spark, enumerate(texts))
    scored_df = fit_and_score(
        docs_df,
        F.col("doc_id") < 50,
        smoothing=FINE_SMOOTHING,
        layout=multi_stage_layout,
    )
    reference = ReferenceModel(texts[:50])
    expected = {doc_id: reference.score(text) for doc_id, text in enumerate(texts)}
    assert dict(collect_sorted(scored_df, "doc_id", "score")) == pytest.approx(
        expected, rel=1e-5
    )


def test_sample_matches_sql_and_model_beats_unigram_on_held_out_documents(
    spark, sample_dir
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in table["doc_id"]
    ]
    folds = pa.table({"doc_id": table["doc_id"], "held_out": is_held_out})
    scored_df = queries.compute_language_model_scores(spark, sample_dir)
    expected = fetch_duckdb_rows(UNIGRAM_SCORES_SQL, documents=table, folds=folds)
    assert collect_sorted(scored_df.drop("score")) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    held_out_rows = scored_df.filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out_rows) >= 0.9 * len(
        held_out_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, "never learned")]])
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, rows):
    scored_df = fit_and_score(documents(spark, rows), F.lit(None).cast("boolean"))
    assert collect_sorted(scored_df) == [(1, 3, 0, 0, 0.0, 0.0)][: len(rows)]

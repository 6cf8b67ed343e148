"""Test source mixing against hand-computed targets, and budget fitting against brute force."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixledger.llm import queries
from mixledger.llm.mixing import Mix, fit_budget, mix_sources, weight_by_name, plan_mix
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)


def get_sampled_by_source(plan):
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.size * row.copies
    return sampled_sizes


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_knapsack_matches_brute_force_optimum(histogram, data):
    sizes, counts = map(np.array, zip(*sorted(histogram.items()), strict=True))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    quotas = fit_budget(sizes, counts, budget, knapsack_budget=1_000, seed=1)
    totals = (
        sizes @ choice for choice in product(*(range(count + 1) for count in counts))
    )
    assert ((quotas >= 0) & (quotas <= counts)).all()
    assert abs(sizes @ quotas - budget) == min(abs(total - budget) for total in totals)


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(0, 20_000, 7)
    counts = 10**11 // (sizes + 100) ** 2
    budget = int(sizes @ counts) // 21 * 7
    quotas = fit_budget(sizes, counts, budget, knapsack_budget=2**15, seed=1)
    assert sizes @ quotas == budget
    assert np.abs(quotas[1:] / counts[1:] - 1 / 3).max() < 0.02


def test_small_source_shortfall_is_redistributed_by_weight(spark):
    sizes_by_source = {
        "B": [10],
        "a": [*range(1, 21)],
        "é": [1, 2, 3, 4] * 9,
        None: [5] * 18,
    }
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    docs_df = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    plan = plan_mix(docs_df, queries.SOURCE_MIX).collect()
    # With a 600-word budget, B, null and é hit the 2x upsampling cap in turn; a gets the rest.
    expected = {"B": 20, "a": 220, "é": 180, None: 180}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    assert get_sampled_by_source(plan) == expected
    assert {row.copies for row in plan} == {1, 2}


def test_sample_meets_targets_regardless_of_partitioning(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    plan = plan_mix(docs_df.repartition(3), queries.SOURCE_MIX).collect()
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert get_sampled_by_source(plan) == pytest.approx(targets, rel=1e-3)
    expected = sorted(((row.doc_id, row.size * row.copies) for row in plan), key=repr)
    assert (
        collect_sorted(queries.plan_source_mix(spark, sample_dir), "doc_id", "taken")
        == expected
    )


def test_edge_case_rows_are_mixed_as_planned(spark):
    edge_case_rows = [
        (doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_id_rows = [
        *[(50, "a b", "hot")] * 30,
        *[(None, f"c {n}", "hot") for n in range(10)],
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows, *duplicate_id_rows, (60, "no weight", None)])
    )
    edge_case_word_count = sum(len(split_words(text)) for text in EDGE_CASE_TEXTS)
    weights = {"odd": 2 * edge_case_word_count, "hot": 50}
    mix = Mix(
        weight_by_name(weights),
        budget_share=sum(weights.values()) / (edge_case_word_count + 82),
    )
    mixed_df = mix_sources(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted(mixed_df, "source")) == {
        ("odd",): 2 * len(edge_case_rows),
        ("hot",): 25,
    }


def test_samples_nothing_from_empty_or_blank_input(spark):
    assert plan_mix(documents(spark, []), queries.SOURCE_MIX).isEmpty()
    plan_df = plan_mix(documents(spark, [(1, None, "a")]), queries.SOURCE_MIX)
    assert collect_sorted(plan_df) == [(1, "a", 0, 0, 0.0, 0)]

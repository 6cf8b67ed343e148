"""Tests for trigram counting and word frequency lookups against a plain Python reference."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from mixledger.llm.trigrams import merged, windows
from mixledger.llm.vocabulary import Frequencies

WORD_IDS = (
    st.integers(0, 2) | st.integers(0, 2**32 - 1) | st.sampled_from([2**31, 2**32 - 1])
)
TRIGRAM_COUNTS = st.tuples(WORD_IDS, WORD_IDS, WORD_IDS, st.integers(1, 2**55))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TRIGRAM_COUNTS, max_size=30), min_size=1, max_size=4))
def test_partial_counts_merge_into_sorted_exact_totals(batches):
    expected = Counter()
    for *trigram, count in (record for batch in batches for record in batch):
        expected[*trigram] += count
    actual = merged(
        [np.array(batch, dtype=np.int64).reshape(-1, 4).T for batch in batches]
    )
    assert np.array(actual).T.tolist() == sorted(
        [*key, count] for key, count in expected.items()
    )


def test_windows_do_not_cross_document_boundaries():
    actual = np.array(windows(np.array([5, 6, 0, 7, 0]), end_id=0)).T.tolist()
    assert actual == [[0, 5, 0], [5, 6, 0], [6, 0, 5], [0, 7, 0], [7, 0, 0]]


def test_frequency_lookup_handles_common_rare_and_unknown_words():
    first_ids = np.array([0, 1, 100, 300_000, 900_000])
    counts = np.array([50, 7, 2, 1, 0])
    expected = np.append(np.repeat(counts[:-1], np.diff(first_ids)), 0)
    assert (Frequencies(first_ids, counts, 0).of(np.arange(900_001)) == expected).all()
    assert Frequencies(np.array([0]), np.array([0]), 0).of(np.array([0])).tolist() == [
        0
    ]

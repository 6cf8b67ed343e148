"""Trigrams of word ids and their counts, stored as parallel integer arrays.

A trigram consists of a token ``w``, the preceding token ``v`` and the token ``u`` before that. The
arrays are ordered ``v``, ``w``, ``u`` to match the levels of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from mixledger.llm.parcels import Records
from mixledger.llm.text import mark_run_starts

_ID_BITS = 32


def windows(tokens: np.ndarray, end_id: int) -> Records:
    """Return the trigram ending at each token. A text's end token also starts the next text."""
    previous = np.roll(tokens, 1)
    return previous, tokens, np.where(previous == end_id, end_id, np.roll(previous, 1))


def pairs(records: Records) -> np.ndarray:
    """Pack the word ids ``v`` and ``w`` from the first two arrays into one integer bigram key."""
    return records[0] << _ID_BITS | records[1]


def merged(parts: list[Records]) -> Records:
    """Merge the parts into sorted, distinct trigrams, with their summed counts in the last array."""
    *word_columns, counts = map(np.concatenate, zip(*parts, strict=True))
    order = _radix_argsort(word_columns)
    word_columns = [column.take(order) for column in word_columns]
    run_starts = np.flatnonzero(mark_run_starts(*word_columns))
    return *(column.take(run_starts) for column in word_columns), np.add.reduceat(
        counts.take(order), run_starts
    )


def _radix_argsort(columns: Records) -> np.ndarray:
    """Return the indices that sort the records, using a radix sort.

    Each digit is packed with its index, because sorting plain integers is three times as fast.
    """
    order = indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    for digit in _iter_radix_digits(columns, 63 - index_bits):
        order = order.take(
            np.sort(digit.take(order) << index_bits | indices) & 2**index_bits - 1
        )
    return order


def _iter_radix_digits(columns: Records, digit_bits: int) -> Iterator[np.ndarray]:
    """Treat each record as one wide integer and yield its digits, least significant first."""
    digit, used_bits = 0, 0
    for column in reversed(columns):
        remaining_bits = int(column.max(initial=0)).bit_length()
        while remaining_bits > (free_bits := digit_bits - used_bits):
            yield digit | (column & 2**free_bits - 1) << used_bits
            column = column >> free_bits
            remaining_bits = remaining_bits - free_bits
            digit = 0
            used_bits = 0
        digit = digit | column << used_bits
        used_bits = used_bits + remaining_bits
    yield digit

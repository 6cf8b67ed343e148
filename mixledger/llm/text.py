"""Word tokenization and helpers for applying Arrow UDFs to slices of a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2**19


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[ids[i]]`` in text ``owners[i]``."""

    ids: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with the empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run of equal values in the sorted columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def split_words(texts: pa.Array) -> TokenizedTexts:
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        as_numpy(encoded.indices), as_numpy(text_indices), encoded.dictionary
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``slice_bytes`` excluding its first text."""
    end_offsets = np.cumsum(as_numpy(pc.binary_length(texts)), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to the output of ``sanitize_text``, one slice at a time to limit memory use.

    Only the text column leaves the JVM. ``func`` must be deterministic. The UDF is marked
    nondeterministic so the optimizer does not re-evaluate it in every filter and field that uses
    its result.
    """

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[text_slice]) for text_slice in iter_text_slices(texts)
            )
            pa.default_memory_pool().release_unused()

    return apply_to_slices.asNondeterministic()(sanitize_text(text))

"""Shared text classifier utilities: hashed binary n-gram features and training set sampling."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.llm.text import as_numpy, mark_run_starts
from mixledger.operators.frames import union_by_name
from mixledger.runtime import materialized, materialize_with_metrics

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class IndicatorMatrix(NamedTuple):
    """A binary CSR matrix: row ``i`` has ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def from_rows(
        cls, count: int, rows: np.ndarray, columns: np.ndarray
    ) -> IndicatorMatrix:
        return cls(np.searchsorted(rows, np.arange(count + 1)), columns)

    @classmethod
    def from_arrow(cls, lists: pa.ChunkedArray) -> IndicatorMatrix:
        array = lists.combine_chunks()
        starts = np.concatenate(
            [[0], np.cumsum(as_numpy(array.value_lengths()), dtype=np.int64)]
        )
        return cls(starts, as_numpy(array.flatten()))

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.starts, self.columns)

    def rows(self) -> np.ndarray:
        """Return the row index of each entry in ``columns``."""
        return np.repeat(
            np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows(), weights[self.columns], len(self.starts) - 1)


class TrainingSample(NamedTuple):
    """Training examples with ``id``, ``text`` and ``label`` columns.

    Add ``prior_shift`` to the log-odds of a model trained on them to correct for class balancing.
    """

    examples: DataFrame
    prior_shift: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = as_numpy(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64)


def hash_ngrams(
    doc_indices: np.ndarray, tokens: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every n-gram that lies within a single document."""
    num_ngrams = max(0, len(tokens) - n + 1)
    hashes = np.full(num_ngrams, n, dtype=np.uint64)
    for offset in range(n):
        hashes = ((hashes >> 29) ^ hashes * _GOLDEN_RATIO) + tokens[
            offset : offset + num_ngrams
        ]
    in_same_doc = doc_indices[:num_ngrams] == doc_indices[n - 1 :]
    return doc_indices[:num_ngrams][in_same_doc], hashes[in_same_doc] * _GOLDEN_RATIO


def hash_repeated_features(
    doc_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and a new hash for each repeat of a feature within a document."""
    keys = np.sort(doc_indices << 40 | (hashes >> 24).view(np.int64))
    duplicates = keys[~mark_run_starts(keys)]
    return duplicates >> 40, (duplicates & 2**40 - 1).view(np.uint64) * _GOLDEN_RATIO


def build_indicator_matrix(
    num_docs: int, features: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
) -> IndicatorMatrix:
    """Build a binary matrix marking which of ``2 ** bits`` hash buckets each document hits."""
    keys = np.concatenate(
        [
            rows << bits | (hashes >> (64 - bits)).view(np.int64)
            for rows, hashes in features
        ]
    )
    keys.sort()
    keys = keys[mark_run_starts(keys)]
    return IndicatorMatrix.from_rows(num_docs, keys >> bits, keys & (2**bits - 1))


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    seed: int,
    id_column: str,
    text_column: str,
) -> TrainingSample:
    """Sample up to ``max_per_class`` documents for each ``label`` (0 or 1) in ``labels``.

    Other labels, null ids and labels with no matching document are ignored. An id with both labels
    is treated as 1, and an id with several texts uses the maximum text. Ids are sampled first, so
    only the sampled texts are shuffled. There are at most ``2 * max_per_class`` sampled ids, so
    they are broadcast.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    valid_labels, class_counts = materialize_with_metrics(
        labels.select(
            F.col(id_column).alias("id"), F.col("label").cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts, "id", "left_semi"),
        negative=F.count_if(F.col("label") == 0),
        positive=F.count_if(F.col("label") == 1),
    )
    sample_key = F.xxhash64(F.lit(seed), "id")
    sampled_labels = union_by_name(
        valid_labels.filter(F.col("label") == label)
        .orderBy(sample_key, "id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    matched = texts.join(F.broadcast(sampled_labels), "id")
    examples = matched.groupBy("id", "label").agg(F.max("text").alias("text"))
    downsampling = {
        name: max(1.0, count / max_per_class) for name, count in class_counts.items()
    }
    return TrainingSample(
        materialized(examples),
        math.log(downsampling["positive"] / downsampling["negative"]),
    )

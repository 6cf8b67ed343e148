"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

For a trigram ``u v w``, the three levels store the context word ``v``, the next word ``w`` and the
preceding word ``u``. Each order is smoothed using the next lower order as a prior::

    P(w)       = (c(w) + k) / (N + k (V + 1))
    P(w | v)   = (c(v w) + s(v) P(w)) / (c(v) + s(v))
    P(w | u v) = (c(u v w) / s(u v) + P(w | v)) * s(u v) / (c(u v) + s(u v))

The last factor, the back-off weight, depends only on ``u v`` and is applied when ``v`` is scored.
A token's cost can therefore be computed entirely from the shard of its last two words, and the
probabilities still sum to one. Costs are negative log10 probabilities, quantised to integer steps.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from mixledger.llm.elias_fano import EliasFano, PackedInts
from mixledger.llm.text import mark_run_starts
from mixledger.llm.vocabulary import Frequencies

_NOT_FOUND = -1


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and quantisation parameters.

    ``pseudo_count`` is ``k``. Each ``s`` is ``prior`` times a power of the count of the context's
    rarest word. The powers follow Heaps' law: frequent contexts have more unseen successor types.
    """

    pseudo_count: float = 0.1
    prior: float = 8.0
    bigram_power: float = 0.75
    trigram_power: float = 0.5
    step: float = 1 / 20

    def unigram(self, counts: np.ndarray, frequencies: Frequencies) -> np.ndarray:
        smoothed_total = frequencies.tokens + self.pseudo_count * (
            frequencies.words + 1
        )
        return (counts + self.pseudo_count) / smoothed_total

    def strength(self, counts: np.ndarray, power: float) -> np.ndarray:
        return self.prior * np.maximum(counts, 1) ** power

    def bigram(
        self,
        bigram_counts: np.ndarray,
        v: np.ndarray,
        w: np.ndarray,
        frequencies: Frequencies,
    ) -> np.ndarray:
        context_counts = frequencies.of(v)
        strength = self.strength(context_counts, self.bigram_power)
        unigram_probs = self.unigram(frequencies.of(w), frequencies)
        return (bigram_counts + strength * unigram_probs) / (context_counts + strength)

    def cost(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log(probabilities) / (-self.step * np.log(10))).astype(
            np.int64
        )


class TrieLevel(NamedTuple):
    """One trie level, where ``pointers`` holds the start offset of each parent's children.

    Each parent's child word ids are offset by the preceding value, so the whole level is monotone.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, is_first_child: np.ndarray, ids: np.ndarray) -> TrieLevel:
        pointers = np.concatenate([[0], np.flatnonzero(is_first_child)[1:], [len(ids)]])
        gaps = np.where(is_first_child, ids + 1, np.diff(ids, prepend=0))
        return cls(EliasFano.of(pointers), EliasFano.of(np.pad(gaps, 1).cumsum()))

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given id, or -1 if either is missing.

        Most nodes have one child, so the first is read directly and only later ones need a search.
        """
        valid_idx = np.flatnonzero(parents != _NOT_FOUND)
        valid_parents = parents[valid_idx]
        is_run_start = mark_run_starts(valid_parents)
        starts, ends = self.pointers.at_and_next(valid_parents[is_run_start])
        bases, first_values = self.words.at_and_next(starts)
        run_idx = is_run_start.cumsum() - 1
        targets = bases[run_idx] + ids[valid_idx] + 1
        first_values = first_values[run_idx]
        children = np.full(len(ids), _NOT_FOUND)
        children[valid_idx] = np.where(
            targets == first_values, starts[run_idx], _NOT_FOUND
        )

        search_idx = np.flatnonzero(
            (targets > first_values) & (ends - starts > 1)[run_idx]
        )
        positions, is_equal = self.words.successor(targets[search_idx])
        is_child = is_equal & (positions <= ends[run_idx[search_idx]])
        children[valid_idx[search_idx]] = np.where(is_child, positions - 1, _NOT_FOUND)
        return children


class NgramTrie(NamedTuple):
    contexts: TrieLevel
    bigrams: TrieLevel
    trigrams: TrieLevel
    bigram_costs: PackedInts
    backoff_costs: PackedInts
    trigram_savings: PackedInts

    @classmethod
    def of(
        cls, ngrams: np.ndarray, frequencies: Frequencies, smoothing: Smoothing
    ) -> NgramTrie:
        """Build a trie from the arrays ``v``, ``w``, ``u`` and count, sorted by ``(v, w, u)``."""
        v, w, u, counts = ngrams
        is_new_pair = mark_run_starts(v, w)
        pair_idx = is_new_pair.cumsum() - 1
        pair_v = v[is_new_pair]
        pair_w = w[is_new_pair]
        pair_counts = np.bincount(pair_idx, counts)
        is_new_context = mark_run_starts(pair_v)
        contexts = pair_v[is_new_context]

        def prior_strength(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
            min_counts = frequencies.of(np.maximum(first_ids, second_ids))
            prior = smoothing.strength(min_counts, smoothing.trigram_power)
            # Contexts must not cross a document boundary.
            return np.where(second_ids == frequencies.end_id, np.inf, prior)

        bigram_probs = smoothing.bigram(pair_counts, pair_v, pair_w, frequencies)
        bigram_costs = smoothing.cost(bigram_probs)
        trigram_costs = smoothing.cost(
            counts / prior_strength(u, v) + bigram_probs[pair_idx]
        )
        return cls(
            TrieLevel.of(np.arange(len(contexts)) == 0, contexts),
            TrieLevel.of(is_new_context, pair_w),
            TrieLevel.of(is_new_pair, u),
            PackedInts.of(bigram_costs),
            PackedInts.of(
                smoothing.cost(1 / (1 + pair_counts / prior_strength(pair_v, pair_w)))
            ),
            PackedInts.of(bigram_costs[pair_idx] - trigram_costs),
        )

    def costs(
        self, ngrams: np.ndarray, frequencies: Frequencies, smoothing: Smoothing
    ) -> np.ndarray:
        """Return the cost of each trigram, given as the arrays ``v``, ``w`` and ``u``.

        Adjacent trigrams share lookups for their common prefix, so sorted input is fastest.
        """
        is_new_pair = mark_run_starts(*ngrams[:2])
        pair_idx = is_new_pair.cumsum() - 1
        v, w = (row[is_new_pair] for row in ngrams[:2])
        is_new_context = mark_run_starts(v)
        contexts = self.contexts.children(
            np.zeros_like(v[is_new_context]), v[is_new_context]
        )
        pairs = self.bigrams.children(contexts[is_new_context.cumsum() - 1], w)
        triples = self.trigrams.children(pairs[pair_idx], ngrams[2])

        pair_costs = np.empty_like(v)
        seen = np.flatnonzero(pairs != _NOT_FOUND)
        unseen = np.flatnonzero(pairs == _NOT_FOUND)
        pair_costs[seen] = self.bigram_costs.at(pairs[seen]) + self.backoff_costs.at(
            pairs[seen]
        )
        pair_costs[unseen] = smoothing.cost(
            smoothing.bigram(0, v[unseen], w[unseen], frequencies)
        )
        costs = pair_costs[pair_idx]
        seen = np.flatnonzero(triples != _NOT_FOUND)
        costs[seen] -= self.trigram_savings.at(triples[seen])
        return costs

    def save(self, uri: str) -> None:
        """Write the trie to an Arrow file atomically, so a task can safely run more than once."""
        filesystem, path = _resolve_uri(uri)
        columns = [
            pa.ListArray.from_arrays([0, len(part)], part)
            for part in _flatten_arrays(self)
        ]
        batch = pa.record_batch(columns, [str(i) for i in range(len(columns))])
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(tmp_path, path)

    @classmethod
    def open(cls, uri: str) -> NgramTrie:
        """Load a trie, memory-mapping the file if it is local and reading it otherwise."""
        filesystem, path = _resolve_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        arrays = (column.values.to_numpy() for column in batch.columns)
        levels = [
            TrieLevel(EliasFano.read(arrays), EliasFano.read(arrays)) for _ in range(3)
        ]
        return cls(*levels, *(PackedInts.read(arrays) for _ in range(3)))


def _flatten_arrays(node: tuple | np.ndarray | int) -> list[np.ndarray]:
    if isinstance(node, tuple):
        return [array for child in node for array in _flatten_arrays(child)]
    return [np.atleast_1d(node)]


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))

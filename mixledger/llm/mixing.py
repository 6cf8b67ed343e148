"""Mix sources to target weights, using subset sums to match word budgets as closely as possible.

Each source's target is met by full passes over the source plus one partial pass. For the partial
pass, documents are stratified by exact length, a bounded knapsack determines how many to take from
each stratum, and a seeded ordering selects them. Only the length histogram is collected into a
single task, and a source of ``n`` words has at most ``sqrt(2n)`` distinct lengths.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixledger.llm.rows import row_key, join_decisions, with_prefix_sums
from mixledger.llm.text import as_numpy, word_count
from mixledger.runtime import materialized

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns."""


@dataclass(frozen=True)
class Mix:
    """Settings for splitting ``budget_share`` times the corpus size across sources by weight.

    Each source is capped at ``max_passes`` passes, and any shortfall is redistributed among the
    other sources. The last ``knapsack_budget`` of a partial pass is filled by dynamic programming
    and the rest is allocated proportionally, which preserves the source's length distribution.
    ``size`` measures a text; it defaults to the word count but can be a tokenizer's token count.
    """

    weighting: Weighting
    budget_share: float = 1.0
    max_passes: int = 2
    seed: int = 0
    knapsack_budget: int = 2**15
    size: Callable[[Column], Column] = word_count


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    cases = [
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
        )
        index = (F.col("place") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    mix: Mix,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are the id, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    A null source is treated as a regular source. A null text has size 0, and such rows are only
    included in full passes. Documents are never truncated, so a source with a few very long ones
    gets the closest achievable total. Duplicate rows and null ids count as separate documents. Ties
    in the seeded ordering are broken by content, so the plan is deterministic. An empty input gives
    an empty plan.
    """
    plan = _build_sampling_plan(docs, mix, id_column, text_column, source_column)
    return plan.select(F.col("key.id").alias(id_column), *plan.drop("key").columns)


def mix_sources(
    docs: DataFrame,
    mix: Mix,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row, with all columns unchanged, as many times as ``plan_mix`` specifies."""
    plan = _build_sampling_plan(docs, mix, id_column, text_column, source_column)
    sampled_keys = plan.select(
        F.explode(F.array_repeat("key", F.col("copies"))).alias("key")
    )
    return join_decisions(docs, sampled_keys, id_column)


def _build_sampling_plan(
    docs: DataFrame, mix: Mix, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    doc_sizes = materialized(
        docs.select(
            row_key(docs, id_column),
            F.col(source_column).alias("source"),
            F.zeroifnull(mix.size(F.col(text_column))).cast("bigint").alias("size"),
        )
    )
    size_counts = materialized(doc_sizes.groupBy("source", "size").count())
    quotas = _compute_quotas(size_counts, _compute_targets(size_counts, mix), mix)
    sample_key = F.xxhash64(F.lit(mix.seed), "key.id")
    ranked = with_prefix_sums(
        doc_sizes, ["source", "size"], [sample_key, "key"], place=F.lit(1)
    )
    stratum = F.struct("source", "size").alias("stratum")
    copies = F.col("passes") + (F.col("place") < F.col("quota")).cast("int")
    return (
        ranked.select("*", stratum)
        .join(
            quotas.select(stratum, "source_size", "target", "passes", "quota"),
            "stratum",
        )
        .select(
            "key", "source", "size", "source_size", "target", copies.alias("copies")
        )
    )


def _compute_targets(size_counts: DataFrame, mix: Mix) -> DataFrame:
    """Compute each source's target size by water-filling.

    The level (words per unit of weight) is raised until the uncapped sources fill the budget.
    """
    total_size = F.sum(F.col("size") * F.col("count")).alias("source_size")
    sources = materialized(
        mix.weighting(materialized(size_counts.groupBy("source").agg(total_size)))
    )
    cap = F.col("source_size") * mix.max_passes
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        corpus_size, capped_size, uncapped_weight, min_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.zeroifnull(F.min("weight")),
        ).first()
        if min_weight < 0:
            raise ValueError("Weights must not be negative.")
        next_level = (
            (mix.budget_share * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = F.least(F.zeroifnull("weight") * level, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _compute_quotas(size_counts: DataFrame, targets: DataFrame, mix: Mix) -> DataFrame:
    """Compute the full ``passes`` and the partial-pass ``quota`` for each source and size."""
    seed = mix.seed
    knapsack_budget = mix.knapsack_budget

    def allocate_quotas(histogram: pa.Table, target_row: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source_size = target_row["source_size"][0].as_py()
        target = target_row["target"][0].as_py()
        passes, budget = divmod(round(target), max(source_size, 1))
        sizes = as_numpy(histogram["size"])
        counts = as_numpy(histogram["count"])
        return pa.table(
            {
                "source": histogram["source"],
                "size": sizes,
                "source_size": np.full(len(sizes), source_size),
                "target": np.full(len(sizes), target),
                "passes": np.full(len(sizes), passes, dtype=np.int32),
                "quota": fit_budget(sizes, counts, budget, knapsack_budget, seed),
            }
        )

    source_type = size_counts.schema["source"].dataType.simpleString()
    return (
        size_counts.groupBy("source")
        .cogroup(targets.groupBy("source"))
        .applyInArrow(
            allocate_quotas,
            f"source {source_type}, size bigint, source_size bigint, target double, "
            "passes int, quota bigint",
        )
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, knapsack_budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size, up to ``counts``, best add up to ``budget``."""
    rng = np.random.default_rng(seed)
    fraction = max(0, budget - knapsack_budget) / max(1, int(sizes @ counts))
    quotas, remainder = np.zeros_like(counts), 0.0
    # Allocate longest first, so shorter documents absorb the rounding error of longer ones.
    for i in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        remainder += fraction * sizes[i] * counts[i]
        quotas[i] = min(counts[i], max(0, math.floor(remainder / sizes[i])))
        remainder -= quotas[i] * sizes[i]
    return quotas + _solve_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), rng
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-size counts for the bounded subset sum closest to ``budget``.

    Ties go to the smaller sum. Binary splitting groups the documents of each size into items of 1,
    2, 4 and so on, which can be combined into any count. For backtracking, the DP table records the
    item that first made each total reachable.
    """
    items = []
    for size_index in np.flatnonzero(sizes):
        remaining = min(counts[size_index], 2 * budget // sizes[size_index])
        chunk = 1
        while remaining:
            items.append((size_index, min(chunk, remaining)))
            remaining = remaining - min(chunk, remaining)
            chunk = 2 * chunk
    rng.shuffle(items)

    reachable = np.zeros(2 * budget + 1, dtype=bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), dtype=np.int32)
    for item_index, (size_index, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = sizes[size_index] * num_docs
        new_totals = weight + np.flatnonzero(reachable[:-weight] > reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, item_index

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        size_index, num_docs = items[backpointers[total]]
        selected_counts[size_index] += num_docs
        total -= sizes[size_index] * num_docs
    return selected_counts

"""End-to-end tests for the five pipeline stages, on sample data and synthetic edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mixledger.llm import queries
from mixledger.runtime import materialized
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)


def collect_stage_results(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialized(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results[1:]]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_df = queries.read_table(spark, sample_dir, "documents")
    edge_case_df = documents(
        spark, [(-i or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    null_id_df = sample_df.filter("doc_id < 30").withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    docs_df = (
        sample_df.union(sample_df.filter("doc_id < 30"))
        .union(null_id_df)
        .unionByName(edge_case_df, True)
    )
    cleaned, filtered, deduplicated, mixed, encoded = collect_stage_results(
        spark, with_clashing_columns(docs_df), sample_dir
    )
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert set(cleaned) >= set(filtered) > set(deduplicated) >= set(mixed)
    assert len({row.text for row in deduplicated}) == len(deduplicated)
    assert set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.round_trip for row in encoded)


def test_classifier_stage_alone_rejects_low_quality_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs_df, sample_dir)
    retained_ids = {row.doc_id for row in filtered_df.collect()}
    labels = collect_sorted(
        queries.read_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)


def test_pipeline_encodes_only_high_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    labels_df = queries.read_table(spark, data_dir, "labels")
    encoded_df = corpus_pipeline.run(spark, data_dir).join(labels_df, "doc_id")
    assert set(collect_sorted(encoded_df, "quality", "round_trip")) == {(1, True)}


def test_all_stages_handle_empty_input(spark, data_root):
    assert (
        collect_stage_results(spark, documents(spark, []), str(data_root / "sf0.001"))
        == [[]] * 5
    )

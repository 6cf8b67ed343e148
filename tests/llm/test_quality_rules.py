"""Tests for line rules on synthetic pages, and for text metrics against the reference SQL."""

import pyarrow.parquet as pq

from mixledger.llm import queries
from mixledger.llm.quality_rules import QualityRules, clean_documents, evaluate_rules
from mixledger.llm.statements import TEXT_METRICS_SQL
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fetch_duckdb_rows,
    prose,
    with_clashing_columns,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_sample_metrics_match_reference_sql(spark, sample_dir):
    expected = fetch_duckdb_rows(
        TEXT_METRICS_SQL, documents=pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert (
        collect_sorted(queries.evaluate_line_rules(spark, sample_dir), *METRIC_COLUMNS)
        == expected
    )


def test_edge_case_metrics_match_reference_sql(spark):
    partial_ngrams = ["a b c d", "e f g h"] * 2
    overlapping = ["a " * 8, "a " * 9, "a b c d e f g h <x> a b c d e f g h #$"]
    docs_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *partial_ngrams, *overlapping])
    )
    assert collect_sorted(
        evaluate_rules(docs_df), *METRIC_COLUMNS
    ) == fetch_duckdb_rows(TEXT_METRICS_SQL, documents=docs_df.toArrow())


def test_removes_failing_lines_and_keeps_prose(spark):
    paragraph = (
        f"{prose(2)} That is why our privacy policy changed. Write to kim@example.com"
    )
    lines = [
        "Home | News | Sport | Contact",
        prose(1),
        "",
        "Read more...",
        paragraph,
        "BUY!!! NOW!!! $$$ CHEAP!!!",
        "a caption without an end",
        "© 2025 Example. All Rights Reserved.",
    ]
    (row,) = evaluate_rules(documents(spark, [(1, "\n".join(lines))])).collect()
    assert row.kept and row.cleaned == f"{prose(1)}\n\n{paragraph}"
    assert (row.punctuation_lines, row.navigation_lines, row.boilerplate_lines) == (
        3,
        2,
        1,
    )


def test_max_lost_share_threshold_is_inclusive(spark):
    body = prose(3)
    docs_df = documents(
        spark, [(extra, f"{body}\n{'x' * (len(body) + extra)}") for extra in (0, 1)]
    )
    evaluated_df = evaluate_rules(docs_df, QualityRules(max_lost_share=0.5))
    assert collect_sorted(evaluated_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]


def test_cleaning_preserves_extra_columns_duplicate_rows_and_null_ids(spark):
    page = f"{prose(4)}\nSign in"
    docs_df = with_clashing_columns(
        documents(spark, [(1, page), (1, page), (None, page), (2, None)])
    )
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted(cleaned_df, "doc_id", "text", "kept") == [
        (doc_id, prose(4), "mine") for doc_id in (1, 1, None)
    ]
    assert collect_sorted(evaluate_rules(docs_df), "kept", "`a.b`") == [
        (False, "mine"),
        *[(True, "mine")] * 3,
    ]
    assert (
        clean_documents(docs_df.limit(0)).isEmpty()
        and evaluate_rules(documents(spark, [])).isEmpty()
    )


def test_high_quality_sample_documents_pass_line_rules(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    evaluated = (
        queries.evaluate_line_rules(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    high_quality_kept = [
        row.kept for row in evaluated if row.quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in evaluated if not row.quality]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)

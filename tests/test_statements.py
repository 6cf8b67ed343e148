"""Compare each exact query with its reference SQL on sample and edge-case data."""

import pytest

from mixledger.jobs.transform import build_and_test
from mixledger.queries.listing import all_queries
from mixledger.queries.statements import load_statements
from mixledger.queries.workspace import open_workspace
from tests.comparison import assert_matches_sql

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(all_queries()[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "artists_by_popularity",
        "daily_refresh",
        "extract_dim_artists",
        "extract_dim_tracks",
        "quality_report",
        "rejected_extract_lines",
        "responses_to_reports",
    ],
)
def test_pipeline_stages_handle_nulls_and_duplicates(spark, odd_dir, name):
    assert_matches_sql(all_queries()[name](spark, odd_dir), odd_dir, STATEMENTS[name])


def test_build_check_results_match_quality_report(spark, awkward_dir):
    dataset, warehouse = open_workspace(spark, awkward_dir)
    checks_df = build_and_test(dataset["genre_categories"], warehouse).checks
    assert not checks_df.filter("NOT passed").isEmpty()
    assert_matches_sql(checks_df, awkward_dir, STATEMENTS["quality_report"])


@pytest.mark.parametrize("name", ["load_extracts_into_tables", "quality_report"])
def test_table_reports_include_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        all_queries()[name](spark, empty_dir), empty_dir, STATEMENTS[name]
    )

"""Tests for the command-line interface."""

from mixledger.cli import main
from mixledger.schemas import API_RESPONSES
from mixledger.sources.warehouse import Warehouse
from tests.builders import (
    artist,
    make_first_page,
    make_df,
    item,
    response,
    collect_sorted,
)


def test_pipeline_commands_build_warehouse_from_scratch(spark, tmp_path):
    responses = [
        make_first_page(1, 100, [item("one", "ash")]),
        response("artists", 0, {"artists": [artist("ash", "grunge")]}),
    ]
    make_df(spark, API_RESPONSES, responses).write.parquet(
        str(tmp_path / "api_responses.parquet")
    )
    lookup_path = tmp_path / "lookup.csv"
    lookup_path.write_bytes(
        b"playlist_id,track_genre,genre_category\r\nmix,grunge,loud\r\n"
    )
    path_args = ["--data", str(tmp_path), "--warehouse", str(tmp_path / "out")]

    main(["fetch", *path_args])
    main(["process", *path_args, "--days", "2025-09-01"])
    main(["load", *path_args, "--days", "2025-09-01", "--strict"])
    main(["transform", *path_args, "--lookup-csv", str(lookup_path)])

    summary_df = Warehouse(spark, str(tmp_path / "out")).published(
        "presentation", "track_summary"
    )
    assert collect_sorted(summary_df, "track_name", "genre_categories") == [
        ("One", ["loud"])
    ]


def test_query_command_prints_or_writes_results(spark, sample_dir, tmp_path, capsys):
    command = ["query", "response_status_audit", "--data", sample_dir]
    main(command)
    assert "rate_limited" in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "audit")])
    assert not spark.read.parquet(str(tmp_path / "audit")).isEmpty()

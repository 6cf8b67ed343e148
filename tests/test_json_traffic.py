"""Test that dated JSON documents are assigned line numbers without being shuffled."""

from mixledger.session import settings
from mixledger.sources.dated_files import read_dated_json
from tests.traffic import traffic


def test_line_numbering_does_not_shuffle_documents(spark, tmp_path):
    lines = (f'{{"id": "{line_no}"}}\n\n' for line_no in range(1, 501))
    (tmp_path / "playlist_json_data_2025-09-01.json").write_text("".join(lines))
    with traffic(spark) as shuffle_metrics, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ):
        actual = (
            read_dated_json(spark, str(tmp_path))
            .select("line_no", "document.id")
            .collect()
        )
    assert sorted(map(tuple, actual)) == [
        (line_no, str(line_no)) for line_no in range(1, 501)
    ]
    assert shuffle_metrics["rows"] < 50

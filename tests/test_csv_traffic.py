"""Tests that single-line CSV records are shuffled only once."""

from mixledger.session import settings
from mixledger.sources.csv_files import assemble_csv_records, read_file_lines
from tests.traffic import traffic


def test_single_line_records_are_not_reshuffled(spark, tmp_path):
    path = tmp_path / "records.csv"
    path.write_text("".join(f"{i},x\n" for i in range(1_000)) + '"two\nlines",y\n')
    with traffic(spark) as shuffle_metrics, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ):
        records = sorted(
            assemble_csv_records(read_file_lines(spark.read, [str(path)])).collect()
        )
    assert [row.line_no for row in records] == list(range(1_001))
    assert records[-1].line == '"two\nlines",y'
    assert shuffle_metrics["rows"] < 1_100

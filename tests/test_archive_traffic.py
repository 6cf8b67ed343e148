"""Tests that ingesting a rerun shuffles only a small part of the archive."""

from pyspark.sql import functions as F

from mixledger.schemas import SNAPSHOTS
from tests.builders import day, moment
from tests.traffic import generate_rows, incompressible_text, traffic


def test_rerun_does_not_shuffle_unaffected_playlists(spark, warehouse):
    def make_snapshots(count, hour, name):
        columns = {
            "playlist_id": F.col("id"),
            "ds": F.lit(day(1)),
            "ts": F.lit(str(moment(1, hour))),
        }
        return generate_rows(spark, SNAPSHOTS, count, name=name, **columns)

    warehouse.documents.land(make_snapshots(2_000, 7, incompressible_text(1)))
    with traffic(spark) as shuffle_metrics:
        warehouse.documents.land(make_snapshots(10, 9, F.lit("rerun")))
    rows = warehouse.documents.read(of_playlist=["name"]).collect()
    assert (len(rows), sum(row.name == "rerun" for row in rows)) == (2_000, 10)
    assert shuffle_metrics["bytes"] < 300_000

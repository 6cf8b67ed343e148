"""Tests that reading a table after an append does not shuffle unaffected rows."""

from pyspark.sql import functions as F

from mixledger.schemas import DIM_TRACKS
from tests.traffic import generate_rows, incompressible_text, traffic


def test_only_rows_with_conflicting_keys_are_shuffled(spark, warehouse):
    tracks_table = warehouse.table(DIM_TRACKS.name)
    tracks_table.write(
        generate_rows(
            spark,
            DIM_TRACKS,
            2_000,
            track_id=F.col("id"),
            track_name=incompressible_text(1),
        )
    )
    tracks_table.append(
        generate_rows(
            spark, DIM_TRACKS, 10, track_id=F.col("id"), track_name=F.lit("new")
        )
    )
    with traffic(spark) as shuffle_metrics:
        rows = tracks_table.read().collect()
    assert (len(rows), sum(row.track_name == "new" for row in rows)) == (2_000, 10)
    assert shuffle_metrics["bytes"] < 200_000

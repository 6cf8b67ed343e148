"""Test that retention jobs shuffle only archived or restored rows, not entire tables."""

from pyspark.sql import functions as F

from mixledger.jobs.retention import archive_stale, restore_reactivated
from mixledger.schemas import DIM_TRACKS
from tests.traffic import generate_rows, incompressible_text, traffic


def store_tracks(spark, warehouse):
    last_updated_at = F.when(F.col("id") < 10, "2020-01-01").otherwise("2025-01-01")
    column_values = {
        "track_id": F.col("id"),
        "track_name": incompressible_text(2),
        "last_updated_at": last_updated_at,
    }
    warehouse.table("dim_tracks").write(
        generate_rows(spark, DIM_TRACKS, 1_000, **column_values)
    )


def test_restoring_does_not_shuffle_existing_rows(spark, warehouse):
    store_tracks(spark, warehouse)
    warehouse.archived("dim_tracks").write(
        generate_rows(spark, DIM_TRACKS, 5, track_id=F.col("id"))
    )
    with traffic(spark) as shuffle_metrics:
        restore_reactivated(warehouse)
    assert warehouse["dim_tracks"].dropna(subset="track_name").count() == 1_000
    assert warehouse.archived("dim_tracks").read().isEmpty()
    assert shuffle_metrics["bytes"] < 500_000


def test_archiving_does_not_shuffle_retained_rows(spark, warehouse):
    store_tracks(spark, warehouse)
    with traffic(spark) as shuffle_metrics:
        archive_stale(warehouse)
    assert warehouse["dim_tracks"].count() == 990
    assert warehouse.archived("dim_tracks").read().count() == 10
    assert shuffle_metrics["bytes"] < 500_000

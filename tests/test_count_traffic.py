"""Tests that category count updates scale with the changed rows, not the catalog size."""

from pyspark.sql import functions as F

from mixledger.jobs.category_counts import COUNTED_COLUMNS, CategoryCounts
from mixledger.jobs.load import batch_of_snapshots, load_batch
from mixledger.schemas import DIM_TRACKS, GENRE_CATEGORIES, SNAPSHOTS
from tests.builders import make_df, item, collect_sorted, snapshot
from tests.traffic import generate_rows, traffic


def test_unaffected_tracks_are_not_shuffled(spark, warehouse):
    tracks_df = generate_rows(
        spark, DIM_TRACKS, 5_000, track_id=F.col("id"), playlist_id=F.lit("old")
    )
    warehouse.table("dim_tracks").write(tracks_df)
    lookup_df = make_df(spark, GENRE_CATEGORIES, [])
    counts = CategoryCounts(spark, warehouse.root)
    counts.rebuild(warehouse, lookup_df)
    snapshots_df = make_df(spark, SNAPSHOTS, [snapshot("new", 1, [item("7")])])
    merges = load_batch(batch_of_snapshots(snapshots_df, COUNTED_COLUMNS), warehouse)
    with traffic(spark) as shuffle_metrics:
        changes = collect_sorted(counts.apply(merges, lookup_df).drop("genre_category"))
    assert changes == [("new", 0, 1), ("old", 5_000, 4_999)]
    assert shuffle_metrics["rows"] < 500

"""Tests for compressed storage of documents and extracts."""

from mixledger.jobs.process import write_extracts
from mixledger.jobs.refresh import load_extracts
from mixledger.schemas import SNAPSHOTS
from mixledger.sources.warehouse import Warehouse
from tests.builders import day, get_file_mtimes, make_df, item, collect_sorted, snapshot


def test_gzip_round_trip_preserves_values(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), text_compression="gzip")
    playlist_name = 'two\n"lines", é'
    snapshot_row = snapshot("mix", 1, [item("song", "band")]) | {"name": playlist_name}
    warehouse.documents.land(make_df(spark, SNAPSHOTS, [snapshot_row]))
    write_extracts(warehouse, [day(1)])
    assert {
        path.suffix for path in get_file_mtimes(tmp_path) if path.name[:5] == "part-"
    } == {".gz"}
    load_extracts(Warehouse(spark, str(tmp_path)), [day(1)])
    assert collect_sorted(warehouse["dim_tracks"], "track_id", "playlist_name") == [
        ("song", playlist_name)
    ]

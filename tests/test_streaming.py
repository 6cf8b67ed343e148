"""Streaming tests that stop the query after each batch and resume with a new job instance."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mixledger.jobs.refresh import load_snapshots
from mixledger.schemas import DIM_ARTIST_GENRES, DIM_TRACKS, GENRE_CATEGORIES, SNAPSHOTS
from mixledger.session import settings
from mixledger.sources.archive import JSON_LINES
from mixledger.streaming.catalog import CurrentGenreShare, NewTracks, PopularityJumps
from mixledger.streaming.loads import ExtractLoad, SnapshotIngest
from mixledger.streaming.responses import PageAssembly, ResponseHealth
from tests.builders import (
    day,
    get_file_mtimes,
    make_first_page,
    make_df,
    item,
    moment,
    make_record,
    response,
    collect_sorted,
    snapshot,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def land_and_run(job_class, rows, *job_args):
        job = job_class(warehouse, *job_args)
        landing_dir = str(tmp_path / "landing")
        if rows:
            writer = make_df(spark, job.source, rows).write.options(
                **JSON_LINES.write_options
            )
            writer.json(landing_dir, mode="append")
        job.catch_up(job.watch(landing_dir, JSON_LINES))
        return job

    return land_and_run


def test_snapshots_load_out_of_order_and_idle_restart_is_noop(warehouse, deliver):
    newer_snapshot = snapshot("mix", 2, [item("one", "ash", popularity=58), item(None)])
    deliver(SnapshotIngest, [newer_snapshot])
    deliver(
        SnapshotIngest,
        [snapshot("mix", 1, [item("one", popularity=50), item("two")]), newer_snapshot],
    )
    deliver(SnapshotIngest, [snapshot("mix", 1, [item("one", popularity=50)])])
    tracks = collect_sorted(warehouse["dim_tracks"], "track_id", "track_popularity")
    assert tracks == [("one", 58), ("two", None)]
    assert warehouse["fact_track_popularity"].count() == 3
    assert warehouse.quarantine.read().count() == 2

    mtimes_before = get_file_mtimes(Path(warehouse.root, "tables"))
    deliver(SnapshotIngest, [])
    assert get_file_mtimes(Path(warehouse.root, "tables")) == mtimes_before


def test_stale_rows_do_not_overwrite_newer_rows_after_interleaved_batch_load(
    spark, warehouse, deliver
):
    deliver(SnapshotIngest, [snapshot("mix", 5, [item("one", popularity=90)])])
    load_snapshots(
        make_df(spark, SNAPSHOTS, [snapshot("gym", 6, [item("other")])]), warehouse
    )
    deliver(SnapshotIngest, [snapshot("mix", 1, [item("one", popularity=10)])])
    tracks = collect_sorted(warehouse["dim_tracks"], "track_id", "track_popularity")
    assert tracks == [("one", 90), ("other", None)]


@pytest.mark.parametrize(
    "job_class",
    [
        SnapshotIngest,
        NewTracks,
        PopularityJumps,
        CurrentGenreShare,
        PageAssembly,
        ResponseHealth,
    ],
)
def test_small_batch_has_bounded_write_amplification(warehouse, deliver, job_class):
    def make_input_row(index):
        items = [item(f"track{index // 2}", "ash", popularity=index % 2 * 50)]
        if job_class.source is SNAPSHOTS:
            return snapshot(f"list{index}", 1 + index % 2, items)
        return make_first_page(1, 1, items, minute=index % 60) | {
            "playlist_id": f"list{index}"
        }

    deliver(job_class, [make_input_row(index) for index in range(1, 1_000)])
    mtimes_before = get_file_mtimes(warehouse.root)
    deliver(job_class, [make_input_row(0)])
    new_files = get_file_mtimes(warehouse.root).keys() - mtimes_before.keys()
    row_count = sum(
        pq.read_metadata(path).num_rows
        for path in new_files
        if path.suffix == ".parquet"
    )
    document_count = sum(
        path.read_text().count("\n") for path in new_files if path.suffix == ".json"
    )
    assert 0 < row_count + document_count <= 8


def test_late_arriving_record_does_not_overwrite_newer_record(warehouse, deliver):
    table_name = "fact_playlist_popularity_and_size"

    def make_size_record(total_tracks, run_day):
        return make_record(
            table_name, f"mix,2025-09-01,{total_tracks},0,2025-09-01T07:00:00Z", run_day
        )

    deliver(
        ExtractLoad,
        [
            make_size_record(20, 2),
            make_size_record("many", 3),
            make_record("dim_tracks", "not ours"),
        ],
        [table_name],
    )
    deliver(ExtractLoad, [make_size_record(10, 1)], [table_name])
    assert collect_sorted(warehouse[table_name], "playlist_total_tracks") == [(20,)]
    assert collect_sorted(warehouse.quarantine.read(), "reason") == [("bad_value",)]


def test_page_assembly_inserts_updates_and_retracts_document(deliver):
    def ingest_and_collect_documents(*responses):
        documents_df = deliver(PageAssembly, responses).playlists.read()
        return collect_sorted(documents_df, "tracks.items.track.id", "completed_at")

    assert (
        ingest_and_collect_documents(
            response("page", 1, {"items": [item("b")]}, minute=2)
        )
        == []
    )
    completed_at = moment(1, minute=2)
    assert ingest_and_collect_documents(
        make_first_page(2, 1, [item("a")], minute=1)
    ) == [(["a", "b"], completed_at)]
    retry_response = response("page", 1, {"items": [item("c")]}, minute=5)
    assert ingest_and_collect_documents(retry_response) == [(["a", "c"], completed_at)]
    assert (
        ingest_and_collect_documents(make_first_page(3, 1, [item("a")], minute=9)) == []
    )


def test_late_and_duplicate_responses_are_counted_once_in_their_window(deliver):
    rate_limited = response("page", 1, "", minute=4, status=429) | {"retry_after": 30}
    deliver(ResponseHealth, [rate_limited, response("page", 1, "", minute=55)])
    job = deliver(
        ResponseHealth, [rate_limited, response("page", 2, "", minute=0, status=500)]
    )
    assert collect_sorted(job.windows.read()) == [
        (moment(1, minute=0), 2, 1, 1, 30),
        (moment(1, minute=55), 1, 0, 0, None),
    ]
    assert not list(Path(job.warehouse.root).glob("streams/*/progress/state/*"))


def test_batch_replay_after_post_write_failure_is_idempotent(deliver, monkeypatch):
    original_apply = ResponseHealth.apply

    def write_then_fail(job, *batch_args):
        original_apply(job, *batch_args)
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="went away"):
        patch.setattr(ResponseHealth, "apply", write_then_fail)
        deliver(ResponseHealth, [response("page", 1, "")])
    assert collect_sorted(deliver(ResponseHealth, []).windows.read(), "responses") == [
        (1,)
    ]


def test_late_snapshot_corrects_first_seen_record_for_new_track(
    spark, warehouse, deliver
):
    warehouse.table(DIM_TRACKS.name).write(
        make_df(spark, DIM_TRACKS, [{"track_id": "known"}])
    )
    deliver(
        NewTracks, [snapshot("mix", 5, [item("known"), item("fresh", popularity=9)])]
    )
    job = deliver(
        NewTracks, [snapshot("gym", 2, [item("fresh"), item("fresh", popularity=1)])]
    )
    assert collect_sorted(job.announcements()) == [
        ("fresh", day(2), "gym", "Fresh", None)
    ]


def test_late_score_retracts_affected_alert_and_preserves_earlier_alerts(deliver):
    def ingest_and_collect_alerts(scores_by_day):
        snapshots = [
            snapshot("mix", day_num, [item("one", popularity=scores_by_day[day_num])])
            for day_num in scores_by_day
        ]
        alerts_df = deliver(PopularityJumps, snapshots).alerts.read()
        return collect_sorted(alerts_df, "ds", "previous_ds", "popularity_change")

    assert ingest_and_collect_alerts({1: 60, 2: 50, 5: 62}) == [
        (day(2), day(1), -10),
        (day(5), day(2), 12),
    ]
    assert ingest_and_collect_alerts({3: 56, 6: 90}) == [
        (day(2), day(1), -10),
        (day(6), day(5), 28),
    ]


def test_newer_snapshot_replaces_all_genre_shares_for_playlist(
    spark, warehouse, deliver
):
    genres = [{"artist_id": "ash", "artist_genre": "grunge"}]
    lookup = [{"playlist_id": "mix", "track_genre": "grunge", "genre_category": "loud"}]
    for table, rows in ((DIM_ARTIST_GENRES, genres), (GENRE_CATEGORIES, lookup)):
        warehouse.table(table.name).write(make_df(spark, table, rows))

    def ingest_and_collect_shares(*snapshots):
        shares_df = deliver(CurrentGenreShare, snapshots).shares.read()
        return collect_sorted(shares_df, "playlist_id", "genre_category", "ds")

    mix_snapshot = snapshot("mix", 2, [item("a", "ash")])
    gym_snapshot = snapshot("gym", 2, [item("a")])
    assert ingest_and_collect_shares(mix_snapshot, gym_snapshot) == [
        ("gym", "(uncategorized)", day(2)),
        ("mix", "loud", day(2)),
    ]
    late_snapshot = snapshot("mix", 1, [item("b")])
    empty_snapshot = snapshot("gym", 3, [])
    assert ingest_and_collect_shares(late_snapshot, empty_snapshot) == [
        ("mix", "loud", day(2))
    ]


def test_long_running_stream_supports_rocksdb_state_store(spark, warehouse, tmp_path):
    job = CurrentGenreShare(warehouse)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    rocksdb_provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": rocksdb_provider}
    ):
        query = job.start(
            job.watch(str(landing_dir)), every="100 milliseconds", state_partitions=2
        )
    try:
        for day_num in (1, 2):
            batch_df = make_df(
                spark, job.source, [snapshot("mix", day_num, [item("a")])]
            )
            batch_df.write.parquet(str(landing_dir), mode="append")
            query.processAllAvailable()
            assert collect_sorted(job.shares.read(), "ds") == [(day(day_num),)]
    finally:
        query.stop()
    assert len(list(Path(warehouse.root).glob("streams/*/progress/state/0/[0-9]"))) == 2

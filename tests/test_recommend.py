"""Test recommendations against a brute-force pairwise comparison of synthetic playlists."""

import hashlib
import random
from collections import Counter

import pytest

from mixledger.learning.recommend import recommend_tracks
from mixledger.schemas import SNAPSHOTS
from tests.builders import make_df, item, collect_sorted, snapshot


def make_snapshots_df(spark, playlists):
    snapshots = [
        snapshot(playlist_id, 1, list(map(item, tracks)))
        for playlist_id, tracks in playlists.items()
    ]
    return make_df(spark, SNAPSHOTS, snapshots)


def assert_matches_brute_force(actual, playlists):
    def get_training_tracks(playlist_id, tracks):
        held_out_track = min(
            tracks,
            key=lambda track: hashlib.md5(
                f"{playlist_id}-{track}".encode()
            ).hexdigest(),
        )
        return set(tracks) - {held_out_track} if len(tracks) >= 5 else set(tracks)

    training_playlists = {
        playlist_id: get_training_tracks(playlist_id, tracks)
        for playlist_id, tracks in playlists.items()
    }
    for playlist_id, tracks in training_playlists.items():
        expected_scores = Counter()
        for other_tracks in training_playlists.values():
            for track in other_tracks - tracks:
                expected_scores[track] += (
                    len(tracks & other_tracks)
                    / (len(tracks) * len(other_tracks)) ** 0.5
                )
        _, _, recommended_tracks, actual_scores, _ = zip(
            *sorted(row for row in actual if row[0] == playlist_id)
        )
        assert actual_scores == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:10]
        )
        assert actual_scores == pytest.approx(
            [expected_scores[track] for track in recommended_tracks]
        )
        assert len(set(recommended_tracks) - tracks) == 10


def test_duplicate_playlists_do_not_displace_other_neighbours(spark):
    shared_tracks = [f"core{n}" for n in range(30)]
    playlists = {f"copy{n}": shared_tracks for n in range(80)}
    playlists["cousin"] = [*shared_tracks[:3], *(f"new{n}" for n in range(12))]
    playlists |= {f"stranger{n}": [f"chart{n}" for n in range(12)] for n in range(3)}
    actual = collect_sorted(recommend_tracks(make_snapshots_df(spark, playlists)))
    assert (
        sum(
            score == 0
            for playlist_id, _, _, score, _ in actual
            if playlist_id.startswith("copy")
        )
        == 0
    )
    assert_matches_brute_force(actual, playlists)


def test_scores_include_all_overlapping_playlists_regardless_of_popularity_threshold(
    spark,
):
    rng = random.Random(5)
    playlists = {
        f"list{n}": [
            *(f"hit{n}" for n in range(3) if rng.random() < 0.6),
            *(f"track{n}" for n in rng.sample(range(400), rng.randint(1, 9))),
        ]
        for n in range(120)
    } | {"hermit": ["unheard"]}
    actual = collect_sorted(recommend_tracks(make_snapshots_df(spark, playlists)))
    assert_matches_brute_force(actual, playlists)
    assert (
        collect_sorted(
            recommend_tracks(make_snapshots_df(spark, playlists), hit_holders=2)
        )
        == actual
    )

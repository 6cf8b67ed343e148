WITH
-- include: current_runs
,
-- include: entries current_runs
,
-- include: playlist_pairs items item.track.id
SELECT playlist_a, playlist_b, size_a AS tracks_a, size_b AS tracks_b, shared AS shared_tracks, jaccard
FROM playlist_pairs WHERE jaccard >= 0.5

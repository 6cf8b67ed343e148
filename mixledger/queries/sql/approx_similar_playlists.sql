WITH
-- include: current_runs
,
-- include: entries current_runs
,
-- include: playlist_pairs credits credit.id
SELECT playlist_a, playlist_b, jaccard FROM playlist_pairs WHERE jaccard >= 0.4

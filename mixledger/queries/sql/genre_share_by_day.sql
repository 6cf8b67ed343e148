WITH
-- include: latest_runs
,
-- include: entries latest
, genres AS (
    SELECT DISTINCT playlist_id, ds, artist_id, genre FROM genre_entries WHERE genre IS NOT NULL
),
-- include: run_shares
SELECT * FROM run_shares

WITH
-- include: accepted dim_tracks
SELECT accepted.playlist_id AS run_playlist_id, ds, ts, line_no,
-- include: track_cells
FROM accepted

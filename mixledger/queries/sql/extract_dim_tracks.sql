WITH
-- include: latest_runs
,
-- include: entries latest
,
-- include: flat_tracks
SELECT * RENAME (place AS item_position) FROM flat_tracks

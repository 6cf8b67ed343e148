WITH
-- include: latest_runs
,
-- include: entries latest
SELECT playlist_id, ds, place AS item_position, track_id, track_name, credit.id AS track_artist_id,
       credit.name AS track_artist_name, subplace AS track_artist_order, ts AS last_updated_at
FROM credits

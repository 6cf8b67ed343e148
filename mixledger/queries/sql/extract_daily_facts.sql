WITH
-- include: latest_runs
,
-- include: entries latest
SELECT 'fact_playlist_popularity_and_size' AS table_name, playlist_id, ds AS date, 1 AS list_position,
       playlist_id AS entity_id, NULL::INTEGER AS popularity, followers.total AS total_followers,
       tracks.total AS total_tracks, ts AS last_updated_at
FROM latest
UNION ALL
SELECT 'fact_track_popularity', playlist_id, ds, place, item.track.id, item.track.popularity, NULL,
       NULL, ts
FROM items
UNION ALL
SELECT 'fact_artist_popularity', playlist_id, ds, place, artist.id, artist.popularity,
       artist.followers.total, NULL, ts
FROM artist_entries

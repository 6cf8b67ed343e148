-- The number of rows that retention moves out, by table and id.
-- include: staged_keys
, dimensions AS (
    SELECT * FROM natural_keys WHERE name IN ('dim_playlists', 'dim_tracks', 'dim_artists')
), stale AS (
    SELECT name, key_1 FROM dimensions
    WHERE last_updated_at < (SELECT max(last_updated_at) - INTERVAL 180 DAYS FROM dimensions)
), references_left AS (
    SELECT * FROM (
        SELECT track_id, 'dim_playlists' AS name, playlist_id AS key_1 FROM dim_tracks
        UNION ALL SELECT track_id, 'dim_artists', track_artist_id FROM dim_tracks
        UNION ALL SELECT track_id, 'dim_artists', track_artist_id FROM dim_track_artists
    ) WHERE track_id NOT IN (SELECT key_1 FROM stale WHERE name = 'dim_tracks')
), leaving AS (
    SELECT name[5:-2] AS entity, key_1 FROM stale ANTI JOIN references_left USING (name, key_1)
), archived_rows AS (
    SELECT entity, name AS table_name, key_1 AS entity_id, count(*) AS rows_archived
    FROM natural_keys JOIN leaving USING (key_1)
    WHERE starts_with(split_part(name, '_', 2), entity) GROUP BY ALL
)

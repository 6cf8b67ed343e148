-- The natural and surrogate key of every stored row.
natural_keys AS (
    SELECT 'dim_playlists' AS name, playlist_id AS key_1, NULL::VARCHAR AS key_2, last_updated_at
    FROM dim_playlists
    UNION ALL SELECT 'dim_tracks', track_id, NULL, last_updated_at FROM dim_tracks
    UNION ALL SELECT 'dim_artists', artist_id, NULL, last_updated_at FROM dim_artists
    UNION ALL SELECT 'dim_track_artists', track_id, track_artist_id, last_updated_at
    FROM dim_track_artists
    UNION ALL SELECT 'dim_artist_genres', artist_id, artist_genre, last_updated_at
    FROM dim_artist_genres
    UNION ALL SELECT 'fact_playlist_popularity_and_size', playlist_id, date::VARCHAR, last_updated_at
    FROM fact_playlist_popularity_and_size
    UNION ALL SELECT 'fact_track_popularity', track_id, date::VARCHAR, last_updated_at
    FROM fact_track_popularity
    UNION ALL SELECT 'fact_artist_popularity', artist_id, date::VARCHAR, last_updated_at
    FROM fact_artist_popularity
), staged_keys AS (
    SELECT 'stg_' || name AS model, key_1, key_2, md5(key_1 || '-' || key_2) AS table_id,
           last_updated_at
    FROM natural_keys
),
-- include: stored_names

WITH pointers (table_name, column_name, missing_id, parent_table) AS (
    SELECT 'dim_tracks', 'playlist_id', playlist_id, 'dim_playlists' FROM dim_tracks
    UNION ALL SELECT 'fact_playlist_popularity_and_size', 'playlist_id', playlist_id, 'dim_playlists'
    FROM fact_playlist_popularity_and_size
    UNION ALL SELECT 'genre_categories', 'playlist_id', playlist_id, 'dim_playlists'
    FROM genre_categories
    UNION ALL SELECT 'dim_track_artists', 'track_id', track_id, 'dim_tracks' FROM dim_track_artists
    UNION ALL SELECT 'fact_track_popularity', 'track_id', track_id, 'dim_tracks'
    FROM fact_track_popularity
    UNION ALL SELECT 'dim_tracks', 'track_artist_id', track_artist_id, 'dim_artists' FROM dim_tracks
    UNION ALL SELECT 'dim_track_artists', 'track_artist_id', track_artist_id, 'dim_artists'
    FROM dim_track_artists
    UNION ALL SELECT 'dim_artist_genres', 'artist_id', artist_id, 'dim_artists' FROM dim_artist_genres
    UNION ALL SELECT 'fact_artist_popularity', 'artist_id', artist_id, 'dim_artists'
    FROM fact_artist_popularity
)
SELECT *, count(*) AS orphan_rows
FROM pointers
WHERE missing_id IS NOT NULL AND CASE parent_table
    WHEN 'dim_playlists' THEN missing_id NOT IN (SELECT playlist_id FROM dim_playlists)
    WHEN 'dim_tracks' THEN missing_id NOT IN (SELECT track_id FROM dim_tracks)
    ELSE missing_id NOT IN (SELECT artist_id FROM dim_artists) END
GROUP BY ALL

-- The key of every row of three genre models.
-- include: genre_rows dim
, model_keys AS (
    SELECT 'track_genres_categorized' AS model,
-- include: surrogate_key playlist_id,track_id,track_artist_id,track_genre
        AS key_value FROM genre_rows
    UNION ALL SELECT 'playlist_genre_counts',
-- include: surrogate_key playlist_id,track_genre
    FROM (SELECT DISTINCT playlist_id, playlist_name, track_genre, genre_category FROM genre_rows)
    UNION ALL SELECT 'artist_genre_sets', track_artist_id
    FROM (SELECT DISTINCT playlist_id, playlist_name, track_artist_id FROM genre_rows)
)

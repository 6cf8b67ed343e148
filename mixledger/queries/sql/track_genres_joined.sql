WITH
-- include: track_genres dim
SELECT
-- include: surrogate_key playlist_id,track_id,track_artist_id,track_genre
    AS table_id, playlist_id, playlist_name, track_id, track_genre, track_artist_id
FROM joined

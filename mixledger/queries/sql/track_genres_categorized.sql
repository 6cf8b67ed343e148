WITH
-- include: genre_rows dim
SELECT
-- include: surrogate_key playlist_id,track_id,track_artist_id,track_genre
    AS table_id, *
FROM genre_rows

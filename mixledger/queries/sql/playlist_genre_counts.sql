WITH
-- include: genre_rows dim
, counts AS (
    SELECT playlist_id, playlist_name, track_genre, genre_category, count(*) AS genre_count
    FROM genre_rows GROUP BY ALL
)
SELECT
-- include: surrogate_key playlist_id,track_genre
    AS table_id, * EXCLUDE (playlist_id),
    (sum(genre_count) OVER (PARTITION BY genre_category))::BIGINT AS genre_category_count,
    (sum(genre_count) OVER ())::BIGINT AS total_genres_count
FROM counts

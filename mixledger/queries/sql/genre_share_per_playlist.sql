WITH
-- include: genre_rows dim
, counts AS (
    SELECT playlist_id, genre_category, count(*) AS genre_category_count,
           (sum(count(*)) OVER (PARTITION BY playlist_id))::BIGINT AS total_genres_count,
           list_sort(list(DISTINCT track_genre)) AS genre_category_sub_genres
    FROM genre_rows GROUP BY playlist_id, genre_category
)
SELECT playlist_id, genre_category, playlist_name, genre_category_count, total_genres_count,
-- include: share genre_category_count total_genres_count
     , genre_category_sub_genres
FROM counts LEFT JOIN dim_playlists USING (playlist_id)

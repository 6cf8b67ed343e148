WITH
-- include: genre_rows dim
, artist_sets AS (
    SELECT playlist_id, playlist_name, track_artist_id AS artist_id,
-- include: genre_sets
    FROM genre_rows GROUP BY ALL
)
SELECT playlist_id, playlist_name, artist_id, artist_name, genre_categories,
       genre_category_sub_genres, artist_popularity,
       rank() OVER (ORDER BY artist_popularity DESC NULLS FIRST) AS popularity_rank
FROM artist_sets LEFT JOIN dim_artists USING (artist_id)

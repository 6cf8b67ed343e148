WITH
-- include: genre_rows dim
, sizes AS (
    SELECT playlist_id, count(DISTINCT track_id) AS tracks, count(DISTINCT track_artist_id) AS artists,
           count(DISTINCT nullif(track_genre, '(blank)')) AS genres,
           entropy(genre_category) AS category_entropy
    FROM genre_rows GROUP BY playlist_id
), leaders AS (
    SELECT playlist_id, genre_category FROM genre_rows GROUP BY playlist_id, genre_category
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, genre_category) = 1
), medians AS (
    SELECT playlist_id, median(track_popularity) AS median_popularity FROM dim_tracks GROUP BY ALL
)
SELECT s.*, l.genre_category AS top_category, m.median_popularity
FROM sizes s
JOIN leaders l ON l.playlist_id IS NOT DISTINCT FROM s.playlist_id
JOIN medians m ON m.playlist_id IS NOT DISTINCT FROM s.playlist_id

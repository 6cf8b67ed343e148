WITH
-- include: track_genres dim
, filed AS (
    SELECT DISTINCT * FROM genre_categories WHERE playlist_id IS NOT NULL AND genre_category IS NOT NULL
), usual AS (
    SELECT track_genre, genre_category, count(*) AS votes FROM filed GROUP BY track_genre, genre_category
    QUALIFY row_number() OVER (PARTITION BY track_genre ORDER BY votes DESC, genre_category) = 1
)
SELECT playlist_id, track_genre, count(DISTINCT track_id) AS tracks,
       usual.genre_category AS usual_category, coalesce(votes, 0) AS votes
FROM joined ANTI JOIN filed USING (playlist_id, track_genre) LEFT JOIN usual USING (track_genre)
WHERE playlist_id IS NOT NULL GROUP BY ALL

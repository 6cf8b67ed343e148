WITH
-- include: track_genres dim
, repeated AS (
    SELECT playlist_id, track_genre, count(*) AS copies,
           list_sort(list(DISTINCT coalesce(genre_category, '(uncategorized)'))) AS categories
    FROM genre_categories WHERE playlist_id IS NOT NULL AND track_genre IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT playlist_id, track_genre, copies, categories, count(track_id) AS matched_rows,
       count(track_id) * (copies - 1) AS extra_rows
FROM repeated LEFT JOIN joined USING (playlist_id, track_genre)
GROUP BY playlist_id, track_genre, copies, categories

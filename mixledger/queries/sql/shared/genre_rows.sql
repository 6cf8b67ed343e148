-- Genre rows with their categories, over the tables whose names start with <1>.
-- include: track_genres <1>
, genre_rows AS (
    SELECT j.*, coalesce(c.genre_category, '(uncategorized)') AS genre_category
    FROM joined j
    LEFT JOIN genre_categories c ON c.playlist_id = j.playlist_id AND c.track_genre = j.track_genre
)

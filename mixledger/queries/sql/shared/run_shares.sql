-- Category counts and shares of each run, given its items, credits and genres.
pairs AS (
    SELECT *
    FROM (
        SELECT DISTINCT playlist_id, ds, item.track.id AS track_id FROM items
        WHERE item.track.id IS NOT NULL
    ) LEFT JOIN (
        SELECT DISTINCT playlist_id, ds, track_id, credit.id AS artist_id FROM credits
        WHERE credit.id IS NOT NULL
    ) USING (playlist_id, ds, track_id)
), run_counts AS (
    SELECT playlist_id, ds, coalesce(genre_category, '(uncategorized)') AS category, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY playlist_id, ds) AS total
    FROM (
        SELECT playlist_id, ds, coalesce(genre, '(blank)') AS track_genre
        FROM pairs NATURAL LEFT JOIN genres
    ) LEFT JOIN genre_categories USING (playlist_id, track_genre)
    GROUP BY playlist_id, ds, category
), run_shares AS (
    SELECT playlist_id, ds, category AS genre_category, n AS genre_category_count,
-- include: share n total
    FROM run_counts
)

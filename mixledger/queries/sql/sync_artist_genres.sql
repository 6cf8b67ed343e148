WITH
-- include: entries snapshots
, lists AS (
    SELECT artist.id AS artist_id, artist.genres AS genres, ts
    FROM artist_entries WHERE artist.id IS NOT NULL AND artist.genres IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist.id ORDER BY ds DESC, ts DESC, playlist_id DESC, place DESC
    ) = 1
), listed AS (
    SELECT artist_id, artist_genre, ts, max(place)::INTEGER AS place
    FROM (
        SELECT artist_id, ts, unnest(genres) AS artist_genre, generate_subscripts(genres, 1) AS place
        FROM lists
    ) WHERE artist_genre IS NOT NULL GROUP BY ALL
)
SELECT artist_id, artist_genre, coalesce(place, artist_genre_order) AS artist_genre_order,
       coalesce(ts, last_updated_at) AS last_updated_at,
       CASE WHEN is_stored IS NULL THEN 'inserted' WHEN place IS NOT NULL THEN 'updated'
            WHEN artist_id IN (SELECT artist_id FROM lists) THEN 'deleted' ELSE 'kept' END AS action
FROM (SELECT *, true AS is_stored FROM dim_artist_genres)
FULL JOIN listed USING (artist_id, artist_genre)

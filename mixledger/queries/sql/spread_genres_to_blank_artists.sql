WITH RECURSIVE
-- include: collaborators
, labelled (artist_id, genre, hops) USING KEY (artist_id) AS (
    SELECT artist_id, first(artist_genre ORDER BY artist_genre_order NULLS LAST, artist_genre), 0
    FROM dim_artist_genres GROUP BY artist_id
    UNION ALL
    SELECT other_id, first(genre ORDER BY votes DESC, genre), max(hops) + 1
    FROM (
        SELECT c.other_id, l.genre, l.hops, count(*) AS votes
        FROM labelled l JOIN collaborators c ON c.artist_id = l.artist_id
        WHERE c.other_id NOT IN (SELECT artist_id FROM recurring.labelled) GROUP BY ALL
    ) GROUP BY other_id
)
SELECT artist_id, genre AS inferred_genre, hops
FROM (SELECT DISTINCT track_artist_id AS artist_id FROM dim_track_artists)
LEFT JOIN labelled USING (artist_id) WHERE hops IS DISTINCT FROM 0

WITH tagged AS (
    SELECT artist_id, artist_genre, count(*) OVER (PARTITION BY artist_genre) AS artists
    FROM dim_artist_genres
)
SELECT a.artist_genre AS genre_a, b.artist_genre AS genre_b, count(*) AS shared_artists,
       count(*) / (a.artists + b.artists - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT artist_id) FROM tagged) / (a.artists * b.artists) AS lift
FROM tagged a JOIN tagged b ON a.artist_id = b.artist_id AND a.artist_genre < b.artist_genre
GROUP BY a.artist_genre, b.artist_genre, a.artists, b.artists

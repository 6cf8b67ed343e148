SELECT coalesce(artist_genre, '(blank)') AS genre, date, count(*) AS artists,
       avg(artist_popularity) AS average_popularity,
       sum(artist_total_followers)::BIGINT AS total_followers,
       sum(artist_popularity::HUGEINT * artist_total_followers) FILTER (artist_total_followers > 0)
           / sum(artist_total_followers)
             FILTER (artist_total_followers > 0 AND artist_popularity IS NOT NULL)
           AS weighted_popularity
FROM fact_artist_popularity LEFT JOIN dim_artist_genres USING (artist_id) GROUP BY ALL

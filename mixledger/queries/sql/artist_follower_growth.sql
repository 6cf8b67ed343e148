WITH weeks AS (
    SELECT artist_id, date_trunc('week', date)::DATE AS week_start,
           arg_max(artist_total_followers, date) AS followers,
           avg(artist_popularity) AS average_popularity
    FROM fact_artist_popularity GROUP BY ALL
)
SELECT w.*, w.followers::BIGINT - b.followers AS follower_gain,
       follower_gain / nullif(b.followers, 0) AS growth_rate
FROM weeks w LEFT JOIN weeks b ON b.artist_id = w.artist_id AND b.week_start = w.week_start - 7

WITH calendar AS (
    SELECT playlist_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM fact_playlist_popularity_and_size GROUP BY playlist_id
), filled AS (
    SELECT c.playlist_id, c.date, max(f.date) = c.date AS observed,
           arg_max(playlist_total_tracks, f.date) AS total_tracks,
           arg_max(playlist_total_followers, f.date) AS total_followers
    FROM calendar c
    JOIN fact_playlist_popularity_and_size f ON f.playlist_id = c.playlist_id AND f.date <= c.date
    GROUP BY c.playlist_id, c.date
)
SELECT d.*, d.total_tracks::BIGINT - b.total_tracks AS track_change,
       d.total_followers::BIGINT - b.total_followers AS follower_change
FROM filled d LEFT JOIN filled b ON b.playlist_id = d.playlist_id AND b.date = d.date - 1

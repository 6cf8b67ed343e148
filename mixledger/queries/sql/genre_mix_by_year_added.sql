WITH
-- include: genre_rows dim
, years AS (
    SELECT track_id, year(make_timestamp(nullif(epoch_us(track_added_to_playlist_at), 0))) AS year_added,
           count(*) OVER (PARTITION BY playlist_id, year_added) AS tracks_of_year
    FROM dim_tracks
), weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY track_id) AS weight
    FROM genre_rows JOIN years USING (track_id)
)
SELECT playlist_id, year_added::INTEGER AS year_added, genre_category,
       count(DISTINCT track_id) AS tracks, sum(weight) AS track_weight,
       sum(weight / tracks_of_year) AS share
FROM weighted GROUP BY ALL

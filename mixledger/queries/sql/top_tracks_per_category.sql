WITH
-- include: genre_rows dim
SELECT genre_category,
       row_number() OVER (
           PARTITION BY genre_category ORDER BY track_popularity DESC, track_id
       )::INTEGER AS chart_position,
       track_id, track_name, track_artist_name, track_popularity
FROM (SELECT DISTINCT genre_category, track_id FROM genre_rows) JOIN dim_tracks USING (track_id)
WHERE track_popularity IS NOT NULL
QUALIFY chart_position <= 25

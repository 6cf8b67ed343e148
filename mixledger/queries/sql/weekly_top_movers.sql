WITH moves AS (
    SELECT date_trunc('week', date)::DATE AS week_start, track_id,
           arg_max(track_popularity, date)::BIGINT - arg_min(track_popularity, date) AS change
    FROM fact_track_popularity WHERE track_popularity IS NOT NULL GROUP BY ALL
)
SELECT week_start, if(change > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY week_start, change > 0 ORDER BY abs(change) DESC, track_id
       )::INTEGER AS chart_position,
       track_id, track_name, track_artist_name, change AS popularity_change
FROM moves LEFT JOIN dim_tracks USING (track_id) WHERE change <> 0
QUALIFY chart_position <= 20

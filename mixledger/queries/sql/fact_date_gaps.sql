WITH days (table_name, entity_id, date) AS (
    SELECT 'fact_playlist_popularity_and_size', playlist_id, date FROM fact_playlist_popularity_and_size
    UNION ALL SELECT 'fact_track_popularity', track_id, date FROM fact_track_popularity
    UNION ALL SELECT 'fact_artist_popularity', artist_id, date FROM fact_artist_popularity
), stretches AS (
    SELECT table_name, entity_id, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY table_name, entity_id ORDER BY date) - 1 AS gap_end
    FROM days
)
SELECT *, (gap_end - gap_start + 1)::INTEGER AS missing_days FROM stretches WHERE gap_end >= gap_start

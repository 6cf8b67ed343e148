WITH
-- include: model_keys
,
-- include: staged_keys
, all_keys AS (
    FROM model_keys
    UNION ALL SELECT model, coalesce(table_id, key_1) FROM staged_keys
    UNION ALL SELECT 'track_genres_joined',
-- include: surrogate_key playlist_id,track_id,track_artist_id,track_genre
    FROM joined
    UNION ALL SELECT unnest(['playlist_category_rollup', 'playlist_genre_share']),
-- include: surrogate_key playlist_name,genre_category
    FROM (SELECT DISTINCT playlist_name, genre_category FROM genre_rows)
    UNION ALL SELECT unnest(['track_genre_sets', 'track_summary']), track_id FROM dim_tracks
    UNION ALL SELECT 'artist_summary', key_value FROM model_keys WHERE model = 'artist_genre_sets'
), models AS (
    SELECT 'stg_' || name AS model FROM stored_names
    UNION ALL SELECT unnest([
        'track_genres_joined', 'track_genres_categorized', 'playlist_genre_counts',
        'playlist_category_rollup', 'playlist_genre_share', 'track_genre_sets', 'track_summary',
        'artist_genre_sets', 'artist_summary'
    ])
), key_checks AS (
    SELECT model, CASE
               WHEN model = 'stg_dim_playlists' THEN 'playlist_id'
               WHEN model IN ('stg_dim_tracks', 'track_genre_sets', 'track_summary') THEN 'track_id'
               WHEN model IN ('stg_dim_artists', 'artist_genre_sets', 'artist_summary') THEN 'artist_id'
               ELSE 'table_id' END AS column_name,
           count(key_value) FILTER (n > 1) AS repeated,
           coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS missing
    FROM models LEFT JOIN (SELECT *, count(*) AS n FROM all_keys GROUP BY ALL) USING (model)
    GROUP BY model
), results AS (
    SELECT model AS table_name, 'unique' AS check_name, column_name, repeated AS failures
    FROM key_checks
    UNION ALL SELECT model, 'not_null', column_name, missing FROM key_checks
    UNION ALL SELECT name, 'not_empty', NULL, (name NOT IN (SELECT name FROM natural_keys))::BIGINT
    FROM stored_names
)
SELECT *, failures = 0 AS passed FROM results

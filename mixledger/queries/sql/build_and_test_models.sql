WITH
-- include: genre_rows dim
,
-- include: staged_keys
, sizes AS (
    SELECT ['stg_' || name] AS models, count(key_1) AS row_count
    FROM stored_names LEFT JOIN natural_keys USING (name) GROUP BY name
    UNION ALL SELECT ['track_genres_joined'], count(*) FROM joined
    UNION ALL SELECT ['track_genres_categorized'], count(*) FROM genre_rows
    UNION ALL SELECT ['playlist_genre_counts'],
        count(DISTINCT [playlist_id, playlist_name, track_genre, genre_category]) FROM genre_rows
    UNION ALL SELECT ['playlist_category_rollup', 'playlist_genre_share', 'playlist_genre_report'],
        count(DISTINCT [playlist_name, genre_category]) FROM genre_rows
    UNION ALL SELECT ['track_genre_sets', 'track_summary', 'tracks_by_popularity'],
        count(DISTINCT track_id) FROM genre_rows
    UNION ALL SELECT ['artist_genre_sets', 'artist_summary', 'artists_by_popularity'],
        count(DISTINCT [playlist_id, playlist_name, track_artist_id]) FROM genre_rows
)
SELECT unnest(models) AS model, if(generate_subscripts(models, 1) = 3, 'view', 'table') AS stored_as,
       row_count
FROM sizes

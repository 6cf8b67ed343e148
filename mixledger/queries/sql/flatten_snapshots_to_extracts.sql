WITH
-- include: latest_runs
,
-- include: entries latest
,
-- include: stored_names
, keys AS (
    SELECT unnest(['dim_playlists', 'fact_playlist_popularity_and_size']) AS name, ds,
           [playlist_id] AS parts
    FROM latest
    UNION ALL SELECT unnest(['dim_tracks', 'fact_track_popularity']), ds, [item.track.id] FROM items
    UNION ALL SELECT 'dim_track_artists', ds, [track_id, credit.id] FROM credits
    UNION ALL SELECT unnest(['dim_artists', 'fact_artist_popularity']), ds, [artist.id]
    FROM artist_entries
    UNION ALL SELECT 'dim_artist_genres', ds, [artist_id, genre] FROM genre_entries
), extracts AS (
    SELECT name, unnest((SELECT list(DISTINCT ds) FROM snapshots)) AS ds FROM stored_names
)
SELECT name AS table_name, ds, count(parts) AS row_count,
       count(*) FILTER (list_count(parts) < len(parts)) AS null_key_rows,
       count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS distinct_keys
FROM extracts LEFT JOIN keys USING (name, ds) GROUP BY ALL

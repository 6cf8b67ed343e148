WITH cells (bridge, parent_id, children) AS (
    SELECT 'dim_track_artists', track_id, list_prepend(track_artist_id,
           if(json_valid(track_additional_artists), track_additional_artists, '{}')
               ->> '$.*.track_artist_id')
    FROM dim_tracks
    UNION ALL
    SELECT 'dim_artist_genres', artist_id, if(json_valid(artist_genres), artist_genres, '{}') ->> '$.*'
    FROM dim_artists
), listed AS (
    FROM (SELECT bridge, parent_id, unnest(children) AS child FROM cells) WHERE child IS NOT NULL
), links (bridge, parent_id, child) AS (
    SELECT 'dim_track_artists', track_id, track_artist_id
    FROM dim_track_artists SEMI JOIN dim_tracks USING (track_id)
    UNION ALL
    SELECT 'dim_artist_genres', artist_id, artist_genre
    FROM dim_artist_genres SEMI JOIN dim_artists USING (artist_id)
)
SELECT *, 'stale' AS problem FROM (FROM links EXCEPT FROM listed)
UNION ALL SELECT *, 'missing' FROM (FROM listed EXCEPT FROM links)

WITH credited AS (
    SELECT playlist_id, size, l.track_artist_id AS artist_id, count(*) AS tracks,
           count(*) FILTER (track_artist_order = 1) AS lead_tracks
    FROM (SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size FROM dim_tracks)
    JOIN dim_track_artists l USING (track_id)
    WHERE playlist_id IS NOT NULL GROUP BY ALL
)
SELECT playlist_id,
       row_number() OVER (PARTITION BY playlist_id ORDER BY tracks DESC, artist_id)::INTEGER
           AS chart_position,
       artist_id, artist_name, tracks, lead_tracks, tracks / size AS track_share
FROM credited LEFT JOIN dim_artists USING (artist_id)
QUALIFY chart_position <= 5

-- Every two artists who share a track, in both directions.
collaborators AS (
    SELECT DISTINCT a.track_artist_id AS artist_id, b.track_artist_id AS other_id
    FROM dim_track_artists a
    JOIN dim_track_artists b ON a.track_id = b.track_id AND a.track_artist_id <> b.track_artist_id
)

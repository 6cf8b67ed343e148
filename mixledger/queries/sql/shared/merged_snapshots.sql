-- Tracks and both bridges after loading the snapshots <1>.
-- include: entries <1>
,
-- include: flat_tracks
, merged_tracks AS (
    SELECT * EXCLUDE (ds, place)
    FROM (FROM dim_tracks UNION ALL BY NAME FROM flat_tracks WHERE track_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY track_id
        ORDER BY ds DESC NULLS LAST, last_updated_at DESC, playlist_id DESC, place DESC
    ) = 1
), merged_track_artists AS (
    SELECT track_id, track_artist_id FROM dim_track_artists
    UNION SELECT track_id, credit.id FROM credits WHERE track_id IS NOT NULL AND credit.id IS NOT NULL
), merged_artist_genres AS (
    SELECT artist_id, artist_genre FROM dim_artist_genres
    UNION SELECT artist_id, genre FROM genre_entries WHERE artist_id IS NOT NULL AND genre IS NOT NULL
)

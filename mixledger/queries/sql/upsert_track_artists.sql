WITH
-- include: accepted dim_track_artists
, batch AS (
    SELECT cells[1], cells[2], cells[3], cells[4], cells[5]::INTEGER, stamp, turn FROM accepted
),
-- include: upserted dim_track_artists track_id,track_artist_id
SELECT * FROM upserted

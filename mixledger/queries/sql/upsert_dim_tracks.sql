WITH
-- include: accepted dim_tracks
, batch AS (
    SELECT
-- include: track_cells
    , turn FROM accepted
),
-- include: upserted dim_tracks track_id
SELECT * FROM upserted

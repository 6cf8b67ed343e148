WITH
-- include: accepted fact_artist_popularity
, batch AS (
    SELECT cells[1], cells[2]::DATE, cells[3]::INTEGER, cells[4]::INTEGER, stamp, turn FROM accepted
),
-- include: upserted fact_artist_popularity artist_id,date
SELECT * EXCLUDE (action) FROM upserted

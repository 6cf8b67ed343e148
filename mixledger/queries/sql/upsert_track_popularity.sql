WITH
-- include: accepted fact_track_popularity
, batch AS (SELECT cells[1], cells[2]::DATE, cells[3]::INTEGER, stamp, turn FROM accepted),
-- include: upserted fact_track_popularity track_id,date
SELECT * FROM upserted

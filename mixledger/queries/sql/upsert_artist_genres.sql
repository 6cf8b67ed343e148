WITH
-- include: accepted dim_artist_genres
, batch AS (SELECT cells[1], cells[2], cells[3], cells[4]::INTEGER, stamp, turn FROM accepted),
-- include: upserted dim_artist_genres artist_id,artist_genre
SELECT * FROM upserted

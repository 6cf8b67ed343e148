WITH
-- include: accepted dim_artists
SELECT cells[1] AS artist_id, cells[2] AS artist_name, cells[3] AS artist_genres,
       cells[4]::INTEGER AS artist_popularity, cells[5]::INTEGER AS artist_total_followers,
       cells[6] AS artist_external_url, stamp AS last_updated_at,
       count(*) OVER (PARTITION BY cells[1]) AS records
FROM accepted
QUALIFY row_number() OVER (PARTITION BY cells[1] ORDER BY turn DESC) = 1

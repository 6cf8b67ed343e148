WITH
-- include: genre_rows dim
SELECT playlist_id, playlist_name, track_artist_id AS artist_id,
-- include: genre_sets
FROM genre_rows GROUP BY ALL

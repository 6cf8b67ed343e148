WITH
-- include: genre_rows dim
SELECT playlist_id, playlist_name, track_id,
-- include: genre_sets
FROM genre_rows GROUP BY ALL

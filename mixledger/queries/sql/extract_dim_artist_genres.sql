WITH
-- include: latest_runs
,
-- include: entries latest
SELECT playlist_id, ds, place AS artist_position, artist_id, artist_name, genre AS artist_genre,
       subplace AS artist_genre_order, ts AS last_updated_at
FROM genre_entries

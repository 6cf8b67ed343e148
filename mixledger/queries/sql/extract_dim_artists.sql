WITH
-- include: latest_runs
,
-- include: entries latest
SELECT playlist_id, ds, place AS artist_position, artist.id AS artist_id, artist.name AS artist_name,
       coalesce(to_json(map_from_entries(
           list_transform(artist.genres, lambda genre, i: (i::VARCHAR, genre))
       ))::VARCHAR, '{}') AS artist_genres,
       artist.popularity AS artist_popularity, artist.followers.total AS artist_total_followers,
       artist.external_urls.web AS artist_external_url, ts AS last_updated_at
FROM artist_entries

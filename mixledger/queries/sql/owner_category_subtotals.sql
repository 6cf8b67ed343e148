WITH
-- include: genre_rows dim
SELECT ['owner_category', 'owner', 'category', 'all'][grouping(playlist_owner_id, genre_category) + 1]
           AS total_level,
       playlist_owner_id, genre_category, count(*) AS genre_rows,
       count(DISTINCT playlist_id) AS playlists, count(DISTINCT track_id) AS tracks,
       count(DISTINCT track_artist_id) AS artists
FROM genre_rows LEFT JOIN dim_playlists USING (playlist_id)
GROUP BY CUBE (playlist_owner_id, genre_category) HAVING count(*) > 0

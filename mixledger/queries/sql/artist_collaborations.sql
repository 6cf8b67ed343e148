SELECT a.track_artist_id AS artist_a, b.track_artist_id AS artist_b, count(*) AS shared_tracks,
       count(DISTINCT t.track_album_id) AS shared_albums, avg(t.track_popularity) AS average_popularity
FROM dim_track_artists a
JOIN dim_track_artists b ON a.track_id = b.track_id AND a.track_artist_id < b.track_artist_id
LEFT JOIN dim_tracks t ON t.track_id = a.track_id
GROUP BY ALL

-- Genre rows before the lookup, over the tables whose names start with <1>.
joined AS (
    SELECT t.playlist_id, t.playlist_name, t.track_id, l.track_artist_id,
           coalesce(g.artist_genre, '(blank)') AS track_genre
    FROM <1>_tracks t
    LEFT JOIN <1>_track_artists l ON l.track_id = t.track_id
    LEFT JOIN <1>_artist_genres g ON g.artist_id = l.track_artist_id
)

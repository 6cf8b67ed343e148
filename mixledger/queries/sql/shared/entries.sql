-- The items, album artists, artists and genres in the snapshots <1>, with their positions.
items AS (
    SELECT playlist_id, ds, ts, name AS playlist_name, unnest(tracks.items) AS item,
           generate_subscripts(tracks.items, 1)::INTEGER AS place
    FROM <1>
), credits AS (
    SELECT playlist_id, ds, ts, place, item.track.id AS track_id, item.track.name AS track_name,
           unnest(item.track.album.artists) AS credit,
           generate_subscripts(item.track.album.artists, 1)::INTEGER AS subplace
    FROM items
), artist_entries AS (
    SELECT playlist_id, ds, ts, unnest(artists) AS artist,
           generate_subscripts(artists, 1)::INTEGER AS place
    FROM <1>
), genre_entries AS (
    SELECT playlist_id, ds, ts, place, artist.id AS artist_id, artist.name AS artist_name,
           unnest(artist.genres) AS genre, generate_subscripts(artist.genres, 1)::INTEGER AS subplace
    FROM artist_entries
)

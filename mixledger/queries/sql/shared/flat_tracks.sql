-- Items as rows of the track dimension.
flat_tracks AS (
    SELECT ds, place, item.track.id AS track_id, item.track.name AS track_name,
           item.track.album.id AS track_album_id, item.track.album.name AS track_album_name,
           item.track.album.artists[1].id AS track_artist_id,
           item.track.album.artists[1].name AS track_artist_name,
           coalesce(to_json(map_from_entries(list_transform(
               item.track.album.artists[2:],
               lambda a, i: ((i + 1)::VARCHAR, {track_artist_id: a.id, track_artist_name: a.name})
           )))::VARCHAR, '{}') AS track_additional_artists,
           playlist_id, playlist_name,
           CASE WHEN
-- include: is_timestamp item.added_at
           THEN TRY_CAST(item.added_at AS TIMESTAMPTZ) END AS track_added_to_playlist_at,
           item.track.popularity AS track_popularity,
           item.track.external_urls.web AS track_external_url, ts AS last_updated_at
    FROM items
)

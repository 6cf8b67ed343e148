-- A track record's cells in their types.
cells[1] AS track_id, cells[2] AS track_name, cells[3] AS track_album_id,
cells[4] AS track_album_name, cells[5] AS track_artist_id, cells[6] AS track_artist_name,
cells[7] AS track_additional_artists, cells[8] AS playlist_id, cells[9] AS playlist_name,
cells[10]::TIMESTAMPTZ AS track_added_to_playlist_at, cells[11]::INTEGER AS track_popularity,
cells[12] AS track_external_url, stamp AS last_updated_at

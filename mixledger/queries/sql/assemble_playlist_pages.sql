WITH
-- include: answers
SELECT playlist_id, ds, name AS playlist_name, total AS total_tracks,
       pages AS total_number_of_requests, pages = pages_needed AS complete,
       len(entries)::INTEGER AS item_count,
       [id FOR id IN (to_json(entries) ->> '$[*].track.id') IF id IS NOT NULL] AS track_ids
FROM playlists

WITH
-- include: latest_runs
SELECT ds, playlist_id, name AS playlist_name, description AS playlist_description,
       owner.id AS playlist_owner_id, tracks.total AS playlist_total_tracks,
       followers.total AS playlist_total_followers, external_urls.web AS playlist_external_url,
       ts AS last_updated_at
FROM latest

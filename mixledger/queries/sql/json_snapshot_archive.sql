WITH
-- include: latest_runs
SELECT playlist_id, ds, ts, name, description, len(tracks.items)::INTEGER AS item_count,
       len(artists)::INTEGER AS artist_count,
       coalesce([item.track.name FOR item IN tracks.items IF item.track.name IS NOT NULL], [])
           AS track_names
FROM latest

WITH
-- include: latest_runs
, whole AS (
    SELECT *, lag(ds) OVER (PARTITION BY playlist_id ORDER BY ds) AS previous_ds
    FROM latest WHERE len(tracks.items) >= coalesce(tracks.total, 0)
),
-- include: entries whole
SELECT w.playlist_id, w.ds, i.item.track.id AS track_id,
       if(max(i.ds) = w.ds, 'added', 'removed') AS change_type, w.previous_ds
FROM whole w JOIN items i ON i.playlist_id = w.playlist_id AND i.ds IN (w.ds, w.previous_ds)
WHERE w.previous_ds IS NOT NULL AND i.item.track.id IS NOT NULL
GROUP BY w.playlist_id, w.ds, i.item.track.id, w.previous_ds HAVING count(DISTINCT i.ds) = 1

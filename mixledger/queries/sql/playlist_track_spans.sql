WITH
-- include: latest_runs
, held AS (
    SELECT DISTINCT playlist_id, ds, unnest([item.track.id FOR item IN tracks.items]) AS track_id
    FROM latest
), spans AS (
    SELECT playlist_id, track_id, min(ds) AS first_seen, max(ds) AS last_seen, count(*) AS days_seen
    FROM held WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT *, (
    SELECT min(ds) FROM latest
    WHERE latest.playlist_id = spans.playlist_id AND ds > last_seen AND tracks.items IS NOT NULL
      AND (tracks.total IS NULL OR len(tracks.items) >= tracks.total)
) AS removed_on
FROM spans

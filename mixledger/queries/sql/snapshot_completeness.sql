WITH
-- include: latest_runs
,
-- include: entries latest
, item_counts AS (
    SELECT playlist_id, ds, count(*) AS n, count(item.track.id) AS usable,
           count(DISTINCT item.track.id) AS different
    FROM items GROUP BY ALL
), artist_counts AS (
    SELECT c.playlist_id, c.ds, count(DISTINCT credit.id) AS credited,
           count(DISTINCT credit.id) FILTER (a.place IS NULL) AS unanswered
    FROM credits c
    LEFT JOIN artist_entries a ON (a.playlist_id, a.ds) = (c.playlist_id, c.ds) AND artist.id = credit.id
    GROUP BY ALL
)
SELECT playlist_id, ds, tracks.total AS reported_total, coalesce(n, 0)::INTEGER AS item_count,
       coalesce(n - usable, 0)::INTEGER AS unusable_items,
       coalesce(usable - different, 0)::INTEGER AS repeated_items,
       coalesce(credited, 0)::INTEGER AS credited_artists,
       coalesce(unanswered, 0)::INTEGER AS unanswered_artists,
       coalesce(item_count = reported_total AND unanswered_artists = 0, false) AS complete
FROM latest LEFT JOIN item_counts USING (playlist_id, ds) LEFT JOIN artist_counts USING (playlist_id, ds)

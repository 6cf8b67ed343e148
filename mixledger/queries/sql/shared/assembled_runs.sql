-- Each run with its artists and the number of requests that it lacks.
-- include: answers
, artist_needs AS (
    SELECT *, ceil(list_unique(to_json(entries) ->> '$[*].track.album.artists[*].id') / 50)::INTEGER
               AS batches_needed
    FROM playlists
), artist_lists AS (
    SELECT playlist_id, ds, count(*)::INTEGER AS batches,
           flatten(list(a.entries ORDER BY a.seq)) AS artists
    FROM artist_needs n JOIN answers a USING (playlist_id, ds)
    WHERE a.kind = 'artists' AND a.seq BETWEEN 0 AND n.batches_needed - 1
    GROUP BY ALL
), assembled AS (
    SELECT *, pages_needed - pages + batches_needed - coalesce(batches, 0) AS missing
    FROM artist_needs LEFT JOIN artist_lists USING (playlist_id, ds)
)

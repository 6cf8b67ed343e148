-- The response that counts for each request, and each run's needed pages end to end.
bodies AS MATERIALIZED (
    SELECT * REPLACE (CASE WHEN status = 200 AND json_valid(body) THEN body END AS body),
           CASE kind WHEN 'playlist' THEN '$.tracks.items' WHEN 'page' THEN '$.items'
                     WHEN 'artists' THEN '$.artists' END AS list_path
    FROM api_responses
), answers AS (
    SELECT *, json_extract(body, list_path)::JSON[] AS entries,
           min(fetched_at) OVER (PARTITION BY playlist_id, ds, kind, seq) AS first_answered_at
    FROM bodies WHERE json_type(body, list_path) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY playlist_id, ds, kind, seq ORDER BY fetched_at DESC) = 1
), first_pages AS (
    SELECT playlist_id, ds, fetched_at AS ts, body ->> '$.name' AS name,
           (body ->> '$.tracks.total')::INTEGER AS total,
           (body ->> '$.tracks.limit')::INTEGER AS page_size,
           CASE WHEN total > 0 AND page_size > 0 THEN ceil(total / page_size) ELSE 1 END::INTEGER
               AS pages_needed
    FROM answers WHERE kind = 'playlist' AND seq = 0
), playlists AS (
    SELECT f.*, count(*)::INTEGER AS pages, flatten(list(a.entries ORDER BY a.seq)) AS entries,
           max(a.first_answered_at) AS completed_at
    FROM first_pages f JOIN answers a USING (playlist_id, ds)
    WHERE (a.kind = 'playlist' AND a.seq = 0)
       OR (a.kind = 'page' AND a.seq BETWEEN 1 AND f.pages_needed - 1)
    GROUP BY ALL
)

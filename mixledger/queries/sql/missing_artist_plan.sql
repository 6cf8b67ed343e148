WITH
-- include: answers
, credited AS (
    SELECT playlist_id, ds, unnest(ids) AS id, generate_subscripts(ids, 1) AS place
    FROM (SELECT *, to_json(entries) ->> '$[*].track.album.artists[*].id' AS ids FROM playlists)
    WHERE pages = pages_needed
), numbered AS (
    SELECT playlist_id, ds, id,
           row_number() OVER (PARTITION BY playlist_id, ds ORDER BY min(place)) - 1 AS n
    FROM credited WHERE id IS NOT NULL GROUP BY playlist_id, ds, id
), needed AS (
    SELECT playlist_id, ds, 'artists' AS kind, (n // 50)::INTEGER AS seq,
           count(*)::INTEGER AS id_count, string_agg(id, ',' ORDER BY n) AS artist_ids
    FROM numbered GROUP BY ALL
)
SELECT playlist_id, ds, seq, id_count, artist_ids, count(DISTINCT fetched_at) AS attempts,
       arg_max(status, fetched_at) AS last_status
FROM needed
ANTI JOIN answers USING (playlist_id, ds, kind, seq)
LEFT JOIN api_responses USING (playlist_id, ds, kind, seq)
GROUP BY ALL

WITH
-- include: answers
, needed AS (
    SELECT playlist_id, ds, 'page' AS kind, unnest(range(1, pages_needed))::INTEGER AS seq, page_size
    FROM first_pages
)
SELECT playlist_id, ds, seq, seq * page_size AS page_offset, count(DISTINCT fetched_at) AS attempts,
       arg_max(status, fetched_at) AS last_status
FROM needed
ANTI JOIN answers USING (playlist_id, ds, kind, seq)
LEFT JOIN api_responses USING (playlist_id, ds, kind, seq)
GROUP BY ALL
